"""Airline identity and market jobs: who flies a route alone, and which airline a pair of codes means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators.dimensions import bounded_broadcast
from flightdeck.sources import tables


def clean_code(code: Column) -> Column:
    """A code in upper case without outer spaces; NULL if nothing is left."""
    return F.nullif(F.upper(F.trim(code)), F.lit(""))


def airline_exclusive_routes(positions: DataFrame) -> DataFrame:
    """(airline_iata, n_flights, n_exclusive, share): flights on directed routes that no other code flies."""
    codes = ["airline_iata", "origin_airport_iata", "destination_airport_iata"]
    rows = positions.select("id", *[clean_code(F.col(c)).alias(c) for c in codes]).dropna(subset=codes)
    route = codes[1:]
    carriers = rows.groupBy(*route).agg(F.min("airline_iata").alias("first"), F.max("airline_iata").alias("last"))
    alone = bounded_broadcast(carriers.where("first = last").select(*route, F.lit(True).alias("alone")))
    flights = rows.join(alone, route, "left").groupBy("airline_iata", "id").agg(F.max("alone").alias("alone"))
    counts = flights.groupBy("airline_iata").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count("alone").alias("n_exclusive")
    )
    return counts.withColumn("share", F.col("n_exclusive") / F.col("n_flights"))


def run_airline_exclusive_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_exclusive_routes(tables.positions(spark, data_dir))


AIRLINE_EXCLUSIVE_ROUTES_SQL = """
WITH rows AS (
    SELECT id, upper(trim(airline_iata)) AS airline_iata, upper(trim(origin_airport_iata)) AS o,
           upper(trim(destination_airport_iata)) AS d
    FROM flight_positions
    WHERE trim(airline_iata) <> '' AND trim(origin_airport_iata) <> '' AND trim(destination_airport_iata) <> ''
), alone AS (SELECT o, d FROM rows GROUP BY o, d HAVING count(DISTINCT airline_iata) = 1)
SELECT airline_iata, count(DISTINCT id) AS n_flights,
       count(DISTINCT id) FILTER (WHERE (o, d) IN (SELECT (o, d) FROM alone)) AS n_exclusive,
       count(DISTINCT id) FILTER (WHERE (o, d) IN (SELECT (o, d) FROM alone)) / count(DISTINCT id) AS share
FROM rows GROUP BY airline_iata
"""


def airline_identity_map(positions: DataFrame, airlines: DataFrame) -> DataFrame:
    """The one directory airline behind every pair of operator codes in the polls.

    Airlines that list both codes decide, else those with the ICAO code, else those with the IATA
    code. Several airlines at the deciding step make the pair 'ambiguous', none at any step
    'unknown'; both leave the airline NULL.
    """
    codes = {"airline_iata": "code.iata", "airline_icao": "code.icao"}
    pairs = (
        positions.select("id", *[clean_code(F.col(c)).alias(c) for c in codes])
        .where("airline_iata is not null or airline_icao is not null")
        .groupBy(*codes).agg(F.count_distinct("id").alias("n_flights"))
    )
    listed = airlines.select("airline_seq", "name", *[clean_code(F.col(path)).alias(c) for c, path in codes.items()])
    steps = {"both": list(codes), "icao": ["airline_icao"], "iata": ["airline_iata"]}
    for method, keys in steps.items():
        found = listed.dropna(subset=keys).groupBy(*keys).agg(
            F.count_distinct("airline_seq").alias("n"), F.min(F.struct("airline_seq", "name")).alias("airline")
        )
        only = F.when(F.col("n") == 1, F.struct("airline.*", F.lit(method).alias("method"))).otherwise(
            F.struct(F.lit(None).cast("bigint").alias("airline_seq"), F.lit(None).cast("string").alias("name"),
                     F.lit("ambiguous").alias("method")))
        pairs = pairs.join(bounded_broadcast(found.select(*keys, only.alias(method))), keys, "left")
    match = F.coalesce(*steps)
    return pairs.select(
        "airline_iata", "airline_icao", match["airline_seq"].alias("airline_seq"), match["name"].alias("name"),
        F.coalesce(match["method"], F.lit("unknown")).alias("method"), "n_flights",
    )


def run_airline_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_identity_map(tables.positions(spark, data_dir), tables.airlines(spark, data_dir))


AIRLINE_IDENTITY_MAP_SQL = """
WITH pairs AS (
    SELECT nullif(upper(trim(airline_iata)), '') AS iata, nullif(upper(trim(airline_icao)), '') AS icao,
           count(DISTINCT id) AS n_flights
    FROM flight_positions GROUP BY 1, 2 HAVING iata IS NOT NULL OR icao IS NOT NULL
), listed AS (
    SELECT DISTINCT airline_seq, name, upper(trim(code.iata)) AS iata, upper(trim(code.icao)) AS icao FROM airlines
), matches AS (
    SELECT p.*, l.airline_seq, l.name,
           CASE WHEN l.iata = p.iata AND l.icao = p.icao THEN 1 WHEN l.icao = p.icao THEN 2 WHEN l.iata = p.iata THEN 3 END AS step
    FROM pairs p LEFT JOIN listed l ON l.icao = p.icao OR l.iata = p.iata
), best AS (SELECT *, min(step) OVER (PARTITION BY iata, icao) AS decides FROM matches)
SELECT iata AS airline_iata, icao AS airline_icao,
       CASE WHEN count(DISTINCT airline_seq) = 1 THEN min(airline_seq) END AS airline_seq,
       CASE WHEN count(DISTINCT airline_seq) = 1 THEN min(name) END AS name,
       CASE WHEN decides IS NULL THEN 'unknown' WHEN count(DISTINCT airline_seq) > 1 THEN 'ambiguous'
            ELSE ['both', 'icao', 'iata'][decides] END AS method,
       any_value(n_flights) AS n_flights
FROM best WHERE step IS NOT DISTINCT FROM decides GROUP BY iata, icao, decides
"""
