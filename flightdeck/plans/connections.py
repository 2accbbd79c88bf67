"""Journeys with connecting flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators.dimensions import bounded_broadcast
from flightdeck.session import fresh_dir
from flightdeck.sources import tables
from flightdeck.sources.details import parsable_documents

# Time to change from one flight to the next, in seconds.
CONNECTION = 2700


def scheduled_flights(details: DataFrame) -> DataFrame:
    """(id, origin, destination, departure, arrival) of every flight whose newest document has all of them."""
    doc = F.struct(
        F.col("doc.airport.origin.code.iata").alias("origin"), F.col("doc.airport.destination.code.iata").alias("destination"),
        F.col("doc.time.scheduled.departure").alias("departure"), F.col("doc.time.scheduled.arrival").alias("arrival"),
    )
    newest = parsable_documents(details).select("id", "fetched_at", "payload", doc.alias("f")).groupBy("id").agg(
        F.max_by("f", F.struct("fetched_at", "payload")).alias("f"))
    return newest.select("id", "f.*").where("origin <> '' and destination <> '' and arrival > departure")


def _written(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "connections")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def earliest_arrivals(flights: DataFrame, hub: str | None = None, start: int | None = None, connection: int = CONNECTION) -> DataFrame:
    """(airport_iata, arrival_time, flight_id): the first flight to reach each airport from ``hub``.

    The journey leaves the hub at or after ``start`` (default: its first departure) and needs ``connection``
    seconds at every other airport. Each round follows only the airports that the round before reached
    earlier than known, so that a flight is looked at again only when more of its airport's flights can be
    caught. ``hub`` defaults to the origin with the most flights.
    """
    flights = _written(flights)
    if hub is None:
        top = flights.groupBy("origin").count().orderBy(F.desc("count"), "origin").first()
        hub = top["origin"] if top else ""
    from_hub = flights.where(F.col("origin") == F.lit(hub))
    if start is not None:
        from_hub = from_hub.where(F.col("departure") >= F.lit(start))
    first = lambda caught: caught.groupBy("destination").agg(F.min(F.struct("arrival", "id")).alias("best"))
    onward = flights.where(F.col("origin") != F.lit(hub))
    known = _written(first(from_hub.where(F.col("destination") != F.lit(hub))))
    news = known
    while not news.isEmpty():
        reached = news.select(F.col("destination").alias("origin"), (F.col("best.arrival") + connection).alias("ready"))
        caught = onward.join(bounded_broadcast(reached), "origin").where("departure >= ready").where(F.col("destination") != F.lit(hub))
        before = known.withColumnRenamed("best", "known")
        better = first(caught).join(before, "destination", "left").where("known is null or best < known")
        found = _written(better)
        known = _written(known.unionByName(found.select("destination", "best")).groupBy("destination").agg(F.min("best").alias("best")))
        # A smaller id at the same time opens no further flights.
        news = found.where("known is null or best.arrival < known.arrival").select("destination", "best")
    return known.select(
        F.col("destination").alias("airport_iata"), F.col("best.arrival").alias("arrival_time"), F.col("best.id").alias("flight_id"))


def run_earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return earliest_arrivals(scheduled_flights(tables.details(spark, data_dir)))


EARLIEST_ARRIVALS_SQL = """
WITH RECURSIVE documents AS (
    SELECT id, payload::JSON AS p FROM (SELECT * FROM flight_details WHERE json_valid(payload) AND payload LIKE '{%')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, payload DESC) = 1
), flights AS (
    SELECT * FROM (SELECT id, p->>'$.airport.origin.code.iata' AS origin, p->>'$.airport.destination.code.iata' AS destination,
        (p->>'$.time.scheduled.departure')::BIGINT AS departure, (p->>'$.time.scheduled.arrival')::BIGINT AS arrival FROM documents)
    WHERE origin <> '' AND destination <> '' AND arrival > departure
), hub AS (SELECT origin AS hub FROM flights GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
caught AS (
    SELECT id, destination, arrival FROM flights, hub WHERE origin = hub
    UNION
    SELECT f.id, f.destination, f.arrival FROM flights f JOIN caught c ON f.origin = c.destination AND f.departure >= c.arrival + 2700
    WHERE f.origin <> (SELECT hub FROM hub)
)
SELECT destination AS airport_iata, min(arrival) AS arrival_time, arg_min(id, (arrival, id)) AS flight_id
FROM caught WHERE destination <> (SELECT hub FROM hub) GROUP BY destination
"""
