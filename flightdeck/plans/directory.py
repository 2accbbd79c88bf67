"""Directory jobs (airports, airlines) and the raw-zone landing and selection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators.dimensions import with_airline_names
from flightdeck.operators.polls import newest_poll
from flightdeck.plans.common import AIRPORT_DIMENSION_SQL
from flightdeck.session import fresh_dir
from flightdeck.sources import rawzone, tables
from flightdeck.sources.airlines import airline_codes, airline_country_map, flatten_directory, shared_codes
from flightdeck.sources.airports import airport_dimension, load_airport_dimension, store_airport_dimension


def run_airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport dimension, store it (replacing any previous version) and reload it."""
    path = fresh_dir(spark, "airport_dimension")
    dim = airport_dimension(tables.airports_raw(spark, data_dir), tables.country_continents(spark, data_dir))
    store_airport_dimension(dim, path)
    return load_airport_dimension(spark, path)


AIRPORT_DIMENSION_SQL = AIRPORT_DIMENSION_SQL


def run_airline_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline directory as one flat table (airline_seq, name, iata, icao, country)."""
    return flatten_directory(tables.airlines(spark, data_dir))


AIRLINE_DIRECTORY_SQL = """
SELECT airline_seq, name, code.iata AS iata, code.icao AS icao, country FROM airlines
"""


def run_airline_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_codes(tables.airlines(spark, data_dir))


AIRLINE_CODES_SQL = """
SELECT airline_seq, 'iata' AS kind, code.iata AS code, country FROM airlines WHERE code.iata IS NOT NULL AND code.iata <> ''
UNION ALL
SELECT airline_seq, 'icao', code.icao, country FROM airlines WHERE code.icao IS NOT NULL AND code.icao <> ''
"""


def run_airline_country_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_country_map(tables.airlines(spark, data_dir))


def run_shared_airline_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """IATA codes listed by two or more airlines, which count a flight once per airline."""
    return shared_codes(tables.airlines(spark, data_dir))


SHARED_AIRLINE_CODES_SQL = """
SELECT code.iata AS iata, count(*) AS n_airlines, min(airline_seq) AS first_seq, max(airline_seq) AS last_seq
FROM airlines WHERE code.iata IS NOT NULL AND code.iata <> '' GROUP BY 1 HAVING count(*) >= 2
"""


def flights_with_airline(poll_rows: DataFrame, airlines: DataFrame) -> DataFrame:
    """Every row of a poll with the name and sequence of each airline its code matches."""
    return with_airline_names(poll_rows, airlines).select("id", "airline_iata", "on_ground", "airline_seq", "name")


def run_flights_with_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights_with_airline(newest_poll(tables.positions(spark, data_dir)), tables.airlines(spark, data_dir))


FLIGHTS_WITH_AIRLINE_SQL = """
SELECT f.id, f.airline_iata, f.on_ground, l.airline_seq, l.name
FROM flight_positions f LEFT JOIN airlines l ON f.airline_iata = l.code.iata
WHERE f.snapshot_epoch = (SELECT max(snapshot_epoch) FROM flight_positions)
"""


def run_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every polled row in a new raw zone, twice (the second landing adds nothing), and
    return the raw zone read back with its folder keys."""
    root = fresh_dir(spark, "rawzone")
    rows = tables.positions(spark, data_dir)
    rawzone.land_snapshots(rows, root)
    rawzone.land_snapshots(rows, root)
    return rawzone.read_raw_zone(spark, root)


SNAPSHOT_INGEST_SQL = """
SELECT * EXCLUDE (t), CAST(year(t) AS INTEGER) AS tech_year, strftime(t, '%Y-%m') AS tech_month, t::DATE AS tech_day
FROM (SELECT *, to_timestamp(snapshot_epoch) AT TIME ZONE 'Europe/Paris' AS t FROM flight_positions)
"""


def run_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest poll of the local day of the newest poll."""
    return rawzone.latest_snapshot(tables.positions(spark, data_dir))


LATEST_SNAPSHOT_SQL = """
SELECT * FROM flight_positions WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM flight_positions)
"""
