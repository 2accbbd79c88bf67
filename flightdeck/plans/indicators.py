"""The headline indicators, computed on one poll.

Each indicator is a function of DataFrames (one poll of ``flight_positions`` or the newest
fetched ``flight_details``, plus directories) and a ``run_*`` job of (spark, data_dir) that picks
the newest poll. Repeated rows count each time, as the feed delivered them. Ties are broken by
label ascending with NULL last, so every result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions import haversine_km
from flightdeck.operators.dimensions import bounded_broadcast, with_airline_names, with_route
from flightdeck.operators.polls import newest_epoch, newest_poll, newest_timed_poll, poll
from flightdeck.operators.ranking import ranked, top_per_group, top_rows
from flightdeck.plans.common import AIRPORT_DIMENSION_SQL, NEWEST_POLL_SQL, dimension
from flightdeck.sources import tables
from flightdeck.sources.airlines import airline_country_map
from flightdeck.sources.details import field_columns, model_text, parsable_documents, with_manufacturer

# Placeholder the country and model rules use for an unknown value.
UNKNOWN = "Inconnu"

# ---------------------------------------------------------------------------------------------
# Airline counts on airborne flights


def active_flights(rows: DataFrame) -> DataFrame:
    """Airborne flights that carry an airline code."""
    return rows.where((F.col("on_ground") == 0) & F.col("airline_iata").isNotNull())


def active_flights_per_airline(poll_rows: DataFrame, airlines: DataFrame) -> DataFrame:
    """(name, nb_vols): airborne flights per airline name; unmatched codes form one NULL group."""
    joined = with_airline_names(active_flights(poll_rows), airlines)
    return joined.groupBy("name").agg(F.count(F.lit(1)).alias("nb_vols"))


def top_active_airline(poll_rows: DataFrame, airlines: DataFrame) -> DataFrame:
    """The airline group with the most airborne flights; ties to the smallest name, NULL last."""
    counts = active_flights_per_airline(poll_rows, airlines)
    return top_rows(counts, [F.col("nb_vols").desc(), F.col("name").asc_nulls_last()], 1)


ACTIVE_FLIGHTS_PER_AIRLINE_SQL = f"""
WITH poll AS ({NEWEST_POLL_SQL})
SELECT l.name, count(*) AS nb_vols
FROM poll f LEFT JOIN airlines l ON f.airline_iata = l.code.iata
WHERE f.on_ground = 0 AND f.airline_iata IS NOT NULL
GROUP BY l.name
"""

TOP_ACTIVE_AIRLINE_SQL = f"""
SELECT * FROM ({ACTIVE_FLIGHTS_PER_AIRLINE_SQL}) t
ORDER BY nb_vols DESC, name ASC NULLS LAST LIMIT 1
"""

# ---------------------------------------------------------------------------------------------
# Regional flights (both ends in one continent)


def regional_flights(routed: DataFrame) -> DataFrame:
    """Flights whose two continents are matched and equal ('Unknown' to 'Unknown' counts)."""
    return routed.where(F.col("continent_origin") == F.col("continent_destination"))


def regional_airline_counts(poll_rows: DataFrame, dim: DataFrame, airlines: DataFrame) -> DataFrame:
    """(continent_origin, name, nb_vols, rank): regional flights per airline, ranked per continent."""
    routed = regional_flights(with_route(poll_rows, dim, how="inner"))
    counts = (
        with_airline_names(routed, airlines)
        .groupBy("continent_origin", "name")
        .agg(F.count(F.lit(1)).alias("nb_vols"))
    )
    return ranked(counts, ["continent_origin"], [F.col("nb_vols").desc(), F.col("name").asc_nulls_last()])


def top_regional_airline(
    poll_rows: DataFrame, dim: DataFrame, airlines: DataFrame, named_only: bool = False
) -> DataFrame:
    """Per continent, the airline with the most regional flights.

    By default the winner is chosen among all groups and dropped when it is the NULL-name group,
    so a continent led by unmatched flights has no row. ``named_only=True`` drops the NULL group
    before ranking instead.
    """
    routed = regional_flights(with_route(poll_rows, dim, how="inner"))
    named = with_airline_names(routed, airlines)
    if named_only:
        named = named.where(F.col("name").isNotNull())
    counts = named.groupBy("continent_origin", "name").agg(F.count(F.lit(1)).alias("nb_vols"))
    winners = top_per_group(
        counts, ["continent_origin"], [F.col("nb_vols").desc(), F.col("name").asc_nulls_last()], 1
    )
    return winners.where(F.col("name").isNotNull()).select("continent_origin", "name", "nb_vols")


REGIONAL_AIRLINE_COUNTS_SQL = f"""
WITH poll AS ({NEWEST_POLL_SQL}), dim AS ({AIRPORT_DIMENSION_SQL}),
counts AS (
  SELECT o.continent AS continent_origin, l.name, count(*) AS nb_vols
  FROM poll f
  JOIN dim o ON f.origin_airport_iata = o.iata
  JOIN dim d ON f.destination_airport_iata = d.iata
  LEFT JOIN airlines l ON f.airline_iata = l.code.iata
  WHERE o.continent = d.continent
  GROUP BY o.continent, l.name)
SELECT *, CAST(row_number() OVER (PARTITION BY continent_origin
                                  ORDER BY nb_vols DESC, name ASC NULLS LAST) AS INTEGER) AS rank
FROM counts
"""

TOP_REGIONAL_AIRLINE_SQL = f"""
SELECT continent_origin, name, nb_vols FROM ({REGIONAL_AIRLINE_COUNTS_SQL}) r
WHERE rank = 1 AND name IS NOT NULL
"""

# ---------------------------------------------------------------------------------------------
# Route distances


def route_distances(poll_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Every row with both route ends' coordinates, continents and the great-circle distance."""
    routed = with_route(poll_rows, dim, how="left")
    return routed.withColumn(
        "distance_km", haversine_km(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon"))
    )


ROUTE_COLUMNS = [
    "id",
    "origin_airport_iata",
    "destination_airport_iata",
    "origin_lat",
    "origin_lon",
    "dest_lat",
    "dest_lon",
    "continent_origin",
    "continent_destination",
    "distance_km",
]


def longest_active_flight(poll_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """The airborne airline flight with the greatest route distance (NULL lowest, ties by id)."""
    routed = route_distances(active_flights(poll_rows), dim)
    best = top_rows(routed, [F.col("distance_km").desc_nulls_last(), F.col("id").asc()], 1)
    return best.select(
        "id",
        "number",
        "airline_iata",
        "origin_airport_iata",
        "destination_airport_iata",
        "continent_origin",
        "continent_destination",
        "distance_km",
    )


def max_distance_by_origin_country(poll_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """(origin_country, max_distance_km) over airborne airline flights with a known distance."""
    routed = route_distances(active_flights(poll_rows), dim).where(F.col("distance_km").isNotNull())
    return routed.groupBy("origin_country").agg(F.max("distance_km").alias("max_distance_km"))


_ROUTE_SQL = f"""
WITH poll AS ({NEWEST_POLL_SQL}), dim AS ({AIRPORT_DIMENSION_SQL}),
routed AS (
  SELECT f.*, o.latitude AS origin_lat, o.longitude AS origin_lon, o.continent AS continent_origin,
         o.country AS origin_country,
         d.latitude AS dest_lat, d.longitude AS dest_lon, d.continent AS continent_destination
  FROM poll f
  LEFT JOIN dim o ON f.origin_airport_iata = o.iata
  LEFT JOIN dim d ON f.destination_airport_iata = d.iata),
hh AS (
  SELECT *, pow(sin(radians(dest_lat - origin_lat) / 2), 2)
          + cos(radians(origin_lat)) * cos(radians(dest_lat)) * pow(sin(radians(dest_lon - origin_lon) / 2), 2) AS h
  FROM routed),
dist AS (SELECT *, 2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance_km FROM hh)
"""

ROUTE_DISTANCES_SQL = _ROUTE_SQL + """
SELECT id, origin_airport_iata, destination_airport_iata, origin_lat, origin_lon, dest_lat, dest_lon,
       continent_origin, continent_destination, distance_km
FROM dist
"""

LONGEST_ACTIVE_FLIGHT_SQL = _ROUTE_SQL + """
SELECT id, number, airline_iata, origin_airport_iata, destination_airport_iata,
       continent_origin, continent_destination, distance_km
FROM dist WHERE on_ground = 0 AND airline_iata IS NOT NULL
ORDER BY distance_km DESC NULLS LAST, id ASC LIMIT 1
"""

MAX_DISTANCE_BY_ORIGIN_COUNTRY_SQL = _ROUTE_SQL + """
SELECT origin_country, max(distance_km) AS max_distance_km
FROM dist WHERE on_ground = 0 AND airline_iata IS NOT NULL AND distance_km IS NOT NULL
GROUP BY origin_country
"""

# ---------------------------------------------------------------------------------------------
# Continents


def flights_per_continent(poll_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """(continent_origin, nb_vols): rows per matched origin continent, all rows counted."""
    routed = with_route(poll_rows, dim, how="inner", ends=("origin",))
    return routed.groupBy("continent_origin").agg(F.count(F.lit(1)).alias("nb_vols"))


FLIGHTS_PER_CONTINENT_SQL = f"""
WITH poll AS ({NEWEST_POLL_SQL}), dim AS ({AIRPORT_DIMENSION_SQL})
SELECT o.continent AS continent_origin, count(*) AS nb_vols
FROM poll f JOIN dim o ON f.origin_airport_iata = o.iata
GROUP BY o.continent
"""


def avg_regional_duration(timed_poll: DataFrame, dim: DataFrame) -> DataFrame:
    """(continent_origin, avg_flight_duration_hours) over regional flights of a timed poll.

    The mean ignores NULL durations and is NULL when all are NULL. Seconds are averaged and
    divided afterwards, which keeps the result independent of summation order as far as doubles
    allow.
    """
    routed = regional_flights(with_route(timed_poll, dim, how="inner"))
    seconds = F.col("arrival_time").cast("double") - F.col("departure_time").cast("double")
    return routed.groupBy("continent_origin").agg(
        (F.avg(seconds) / F.lit(3600.0)).alias("avg_flight_duration_hours")
    )


AVG_REGIONAL_DURATION_SQL = f"""
WITH poll AS (
  SELECT * FROM flight_positions
  WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM flight_positions WHERE departure_time IS NOT NULL)),
dim AS ({AIRPORT_DIMENSION_SQL})
SELECT o.continent AS continent_origin,
       avg((f.arrival_time - f.departure_time) / 3600.0) AS avg_flight_duration_hours
FROM poll f
JOIN dim o ON f.origin_airport_iata = o.iata
JOIN dim d ON f.destination_airport_iata = d.iata
WHERE o.continent = d.continent
GROUP BY o.continent
"""

# ---------------------------------------------------------------------------------------------
# Aircraft types


def top_aircraft_model(poll_rows: DataFrame) -> DataFrame:
    """(aircraft_code, nb_vols): most common type code among airborne aircraft, ties by code."""
    airborne = poll_rows.where(
        (F.col("on_ground") == 0) & F.col("aircraft_code").isNotNull() & (F.col("aircraft_code") != "")
    )
    counts = airborne.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("nb_vols"))
    return top_rows(counts, [F.col("nb_vols").desc(), F.col("aircraft_code").asc()], 1)


TOP_AIRCRAFT_MODEL_SQL = f"""
WITH poll AS ({NEWEST_POLL_SQL})
SELECT aircraft_code, count(*) AS nb_vols FROM poll
WHERE on_ground = 0 AND aircraft_code IS NOT NULL AND aircraft_code <> ''
GROUP BY aircraft_code ORDER BY nb_vols DESC, aircraft_code ASC LIMIT 1
"""

# ---------------------------------------------------------------------------------------------
# Detail-document indicators (newest fetched poll)


def newest_fetched_documents(details: DataFrame) -> DataFrame:
    """Parsable documents of the greatest snapshot_epoch in ``flight_details``, repeats kept."""
    return parsable_documents(poll(details, newest_epoch(details)))


def manufacturer_ranking(documents: DataFrame) -> DataFrame:
    """(manufacturer, nb_vols, rank) over parsed documents; rank by count desc, then name."""
    counts = with_manufacturer(documents).groupBy("manufacturer").agg(F.count(F.lit(1)).alias("nb_vols"))
    return ranked(counts, [], [F.col("nb_vols").desc(), F.col("manufacturer").asc()])


def top_manufacturer(documents: DataFrame) -> DataFrame:
    """(manufacturer, nb_vols): the manufacturer with the most documents; 'Autre' can win."""
    counts = with_manufacturer(documents).groupBy("manufacturer").agg(F.count(F.lit(1)).alias("nb_vols"))
    return top_rows(counts, [F.col("nb_vols").desc(), F.col("manufacturer").asc()], 1)


def manufacturer_sql(text_expr: str) -> str:
    """The manufacturer rule as a SQL CASE over the model-text expression ``text_expr``."""
    return f"""
CASE WHEN lower({text_expr}) LIKE '%airbus%' THEN 'Airbus'
     WHEN lower({text_expr}) LIKE '%boeing%' THEN 'Boeing'
     WHEN lower({text_expr}) LIKE '%embraer%' THEN 'Embraer'
     WHEN lower({text_expr}) LIKE '%bombardier%' THEN 'Bombardier'
     WHEN lower({text_expr}) LIKE '%atr%' THEN 'ATR'
     WHEN lower({text_expr}) LIKE '%cessna%' THEN 'Cessna'
     WHEN lower({text_expr}) LIKE '%tecnam%' THEN 'Tecnam'
     ELSE 'Autre' END"""

# Parsable documents in DuckDB: valid JSON whose top level is an object.
PARSABLE_DOCUMENTS_SQL = """
SELECT *, payload::JSON AS j FROM flight_details
WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
"""

_NEWEST_DOCS_SQL = f"""
docs AS (SELECT * FROM ({PARSABLE_DOCUMENTS_SQL}) p
         WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM flight_details)),
made AS (SELECT {manufacturer_sql("(j->>'$.aircraft.model.text')")} AS manufacturer FROM docs)
"""

MANUFACTURER_RANKING_SQL = f"""
WITH {_NEWEST_DOCS_SQL}
SELECT manufacturer, count(*) AS nb_vols,
       CAST(row_number() OVER (ORDER BY count(*) DESC, manufacturer ASC) AS INTEGER) AS rank
FROM made GROUP BY manufacturer
"""

TOP_MANUFACTURER_SQL = f"""
WITH {_NEWEST_DOCS_SQL}
SELECT manufacturer, count(*) AS nb_vols FROM made GROUP BY manufacturer
ORDER BY nb_vols DESC, manufacturer ASC LIMIT 1
"""


def documents_with_country(documents: DataFrame, airlines: DataFrame) -> DataFrame:
    """Parsed documents with ``airline_code``, resolved ``country``, its ``source`` and ``model``.

    The code is the IATA code unless NULL or empty, else ICAO; one lookup in the merged code map
    (an unmatched IATA code is not retried as ICAO). A country that is unmatched, NULL or empty
    falls back to the origin airport's country, then to 'Inconnu'.
    """
    cols = field_columns()
    codes = bounded_broadcast(
        airline_country_map(airlines).select(F.col("code").alias("_code"), F.col("country").alias("_map_country"))
    )
    docs = documents.select(
        "snapshot_epoch",
        "id",
        cols["airline_code"].alias("airline_code"),
        cols["origin_country"].alias("_origin_country"),
        model_text().alias("_model"),
    )
    joined = docs.join(codes, docs["airline_code"] == codes["_code"], "left")
    mapped = F.nullif(F.col("_map_country"), F.lit(""))
    return joined.select(
        "snapshot_epoch",
        "id",
        "airline_code",
        F.coalesce(mapped, F.col("_origin_country"), F.lit(UNKNOWN)).alias("country"),
        F.when(mapped.isNotNull(), F.lit("directory"))
        .when(F.col("_origin_country").isNotNull(), F.lit("airport"))
        .otherwise(F.lit("none"))
        .alias("source"),
        F.coalesce(F.col("_model"), F.lit(UNKNOWN)).alias("model"),
    )


def country_model_counts(documents: DataFrame, airlines: DataFrame) -> DataFrame:
    """(country, model, nb_vols) for documents with a known country and model."""
    resolved = documents_with_country(documents, airlines).where(
        (F.col("country") != UNKNOWN) & (F.col("model") != UNKNOWN)
    )
    return resolved.groupBy("country", "model").agg(F.count(F.lit(1)).alias("nb_vols"))


def top_models_by_country(documents: DataFrame, airlines: DataFrame, k: int = 3) -> DataFrame:
    """(country, model, nb_vols, rank): each country's ``k`` most documented models."""
    counts = country_model_counts(documents, airlines)
    return top_per_group(counts, ["country"], [F.col("nb_vols").desc(), F.col("model").asc()], k)


AIRLINE_COUNTRY_MAP_SQL = """
WITH codes AS (
  SELECT airline_seq, code.iata AS code, country FROM airlines WHERE code.iata IS NOT NULL AND code.iata <> ''
  UNION ALL
  SELECT airline_seq, code.icao AS code, country FROM airlines WHERE code.icao IS NOT NULL AND code.icao <> ''),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY airline_seq DESC) AS rn FROM codes)
SELECT code, country, airline_seq FROM ranked WHERE rn = 1
"""

_DOC_COUNTRY_SQL = f"""
cmap AS ({AIRLINE_COUNTRY_MAP_SQL}),
fields AS (
  SELECT snapshot_epoch, id,
         coalesce(nullif(j->>'$.airline.code.iata', ''), j->>'$.airline.code.icao') AS airline_code,
         j->>'$.airport.origin.position.country.name' AS origin_country,
         j->>'$.aircraft.model.text' AS model_text
  FROM docs),
resolved AS (
  SELECT f.snapshot_epoch, f.id, f.airline_code,
         coalesce(nullif(m.country, ''), f.origin_country, 'Inconnu') AS country,
         CASE WHEN nullif(m.country, '') IS NOT NULL THEN 'directory'
              WHEN f.origin_country IS NOT NULL THEN 'airport' ELSE 'none' END AS source,
         coalesce(f.model_text, 'Inconnu') AS model
  FROM fields f LEFT JOIN cmap m ON f.airline_code = m.code)
"""

COUNTRY_MODEL_COUNTS_SQL = f"""
WITH {_NEWEST_DOCS_SQL}, {_DOC_COUNTRY_SQL}
SELECT country, model, count(*) AS nb_vols FROM resolved
WHERE country <> 'Inconnu' AND model <> 'Inconnu'
GROUP BY country, model
"""

TOP_MODELS_BY_COUNTRY_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY nb_vols DESC, model ASC) AS INTEGER) AS rank
  FROM ({COUNTRY_MODEL_COUNTS_SQL}) c) r
WHERE rank <= 3
"""

AIRLINE_COUNTRY_RESOLUTION_SQL = f"""
WITH docs AS ({PARSABLE_DOCUMENTS_SQL}), {_DOC_COUNTRY_SQL}
SELECT snapshot_epoch, id, airline_code, country, source FROM resolved
"""

# ---------------------------------------------------------------------------------------------
# Jobs of (spark, data_dir)


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.positions(spark, data_dir)


def run_active_flights_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_flights_per_airline(newest_poll(_positions(spark, data_dir)), tables.airlines(spark, data_dir))


def run_regional_airline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_airline_counts(
        newest_poll(_positions(spark, data_dir)), dimension(spark, data_dir), tables.airlines(spark, data_dir)
    )


def run_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_distances(newest_poll(_positions(spark, data_dir)), dimension(spark, data_dir)).select(
        *ROUTE_COLUMNS
    )


def run_longest_active_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_active_flight(newest_poll(_positions(spark, data_dir)), dimension(spark, data_dir))


def run_max_distance_by_origin_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_distance_by_origin_country(newest_poll(_positions(spark, data_dir)), dimension(spark, data_dir))


def run_flights_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights_per_continent(newest_poll(_positions(spark, data_dir)), dimension(spark, data_dir))


def run_avg_regional_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_regional_duration(newest_timed_poll(_positions(spark, data_dir)), dimension(spark, data_dir))


def run_top_aircraft_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_aircraft_model(newest_poll(_positions(spark, data_dir)))


def run_manufacturer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return manufacturer_ranking(newest_fetched_documents(tables.details(spark, data_dir)))


def run_top_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_manufacturer(newest_fetched_documents(tables.details(spark, data_dir)))


def run_country_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_model_counts(
        newest_fetched_documents(tables.details(spark, data_dir)), tables.airlines(spark, data_dir)
    )


def run_top_models_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_models_by_country(
        newest_fetched_documents(tables.details(spark, data_dir)), tables.airlines(spark, data_dir)
    )


def run_airline_country_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline code, resolved country and its source ('directory', 'airport' or 'none') for
    every parsable detail document."""
    docs = parsable_documents(tables.details(spark, data_dir))
    return documents_with_country(docs, tables.airlines(spark, data_dir)).select(
        "snapshot_epoch", "id", "airline_code", "country", "source"
    )
