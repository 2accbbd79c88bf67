"""Aircraft rotations: what an aircraft does between two flights, and how its delays travel on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.sources import tables
from flightdeck.sources.details import field_columns, parsable_documents

# A flight is late when it is more than this many seconds behind its schedule.
LATE_AFTER = 15 * 60


def rotation_flights(positions: DataFrame, details: DataFrame) -> DataFrame:
    """One row per flight of a known registration, with its times and the aircraft's next flight.

    Registration and route come from the flight's newest row, times from its newest parsable
    document. An aircraft's flights follow each other by their first poll, then id. Both tables are
    reduced to a row per flight before they are joined.
    """
    seen = F.struct("registration", "origin_airport_iata", "destination_airport_iata")
    flights = positions.groupBy("id").agg(
        F.max_by(seen, F.struct("snapshot_epoch", "ingested_at")).alias("last"),
        F.min("snapshot_epoch").alias("first_seen"),
    ).select("id", "first_seen", "last.*").where("registration <> ''")
    fields = field_columns()
    times = F.struct(
        fields["real_departure"].alias("departure"),
        fields["effective_arrival"].alias("arrival"),
        F.col("doc.time.scheduled.departure").alias("scheduled_departure"),
        F.col("doc.time.scheduled.arrival").alias("scheduled_arrival"),
    )
    documents = (
        parsable_documents(details).select("id", "fetched_at", times.alias("times"))
        .groupBy("id").agg(F.max_by("times", "fetched_at").alias("times")).select("id", "times.*")
    )
    order = Window.partitionBy("registration").orderBy("first_seen", "id")
    follower = F.struct("id", F.col("origin_airport_iata").alias("origin"), "departure", "scheduled_departure")
    return flights.join(documents, "id", "left").withColumn("next", F.lead(follower).over(order))


def _turns_around() -> Column:
    return F.coalesce(F.col("next.origin") == F.col("destination_airport_iata"), F.lit(False))


def aircraft_turnarounds(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Minutes on the ground between a flight and the aircraft's next one from the same airport.

    NULL when either time is unknown; negative when the documents contradict each other.
    """
    return rotation_flights(positions, details).where(_turns_around()).select(
        "registration",
        F.col("destination_airport_iata").alias("airport_iata"),
        "id",
        F.col("next.id").alias("next_id"),
        F.col("arrival").alias("arrival_time"),
        F.col("next.departure").alias("next_departure_time"),
        ((F.col("next.departure") - F.col("arrival")) / 60.0).alias("ground_minutes"),
    )


def run_aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft_turnarounds(tables.fleet_positions(spark, data_dir), tables.fleet_details(spark, data_dir))


def knock_on_delays(positions: DataFrame, details: DataFrame) -> DataFrame:
    """One row per chain of flights along which an aircraft's lateness was passed on.

    A turnaround passes delay on when the aircraft arrives late and leaves late again. The chain's
    first flight is the root; ``delay_minutes`` adds up the late departures after it.
    """
    late_start = F.col("next.departure") - F.col("next.scheduled_departure")
    passes = _turns_around() & (F.col("arrival") - F.col("scheduled_arrival") > LATE_AFTER) & (late_start > LATE_AFTER)
    so_far = Window.partitionBy("registration").orderBy("first_seen", "id").rowsBetween(Window.unboundedPreceding, 0)
    position = F.struct("first_seen", "id")
    return (
        rotation_flights(positions, details)
        .withColumn("passes", F.coalesce(passes, F.lit(False)))
        .withColumn("chain", F.count_if(~F.col("passes")).over(so_far))  # rises with every break
        .where("passes")
        .groupBy("registration", "chain")
        .agg(
            F.min_by("id", position).alias("root_id"),
            F.max_by("next.id", position).alias("last_id"),
            F.min_by("destination_airport_iata", position).alias("airport_iata"),
            F.count(F.lit(1)).alias("n_delayed"),
            F.sum(late_start / 60.0).alias("delay_minutes"),
        )
        .select("root_id", "last_id", "registration", "airport_iata", "n_delayed", "delay_minutes")
    )


def run_knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return knock_on_delays(tables.fleet_positions(spark, data_dir), tables.fleet_details(spark, data_dir))


_ROTATIONS_SQL = """
WITH last_rows AS (
    SELECT *, min(snapshot_epoch) OVER (PARTITION BY id) AS first_seen,
           row_number() OVER (PARTITION BY id ORDER BY snapshot_epoch DESC, ingested_at DESC) AS newest
    FROM fleet_positions
), documents AS (
    SELECT id, payload::JSON AS p, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS newest
    FROM (SELECT * FROM fleet_details WHERE json_valid(payload) AND payload LIKE '{%')
), times AS (
    SELECT id, (p->>'$.time.real.departure')::BIGINT AS dep,
           coalesce(nullif((p->>'$.time.real.arrival')::BIGINT, 0), (p->>'$.time.estimated.arrival')::BIGINT) AS arr,
           (p->>'$.time.scheduled.departure')::BIGINT AS planned_dep, (p->>'$.time.scheduled.arrival')::BIGINT AS planned_arr
    FROM documents WHERE newest = 1
), legs AS (
    SELECT f.registration, f.id, f.origin_airport_iata AS origin, f.destination_airport_iata AS destination,
           t.* EXCLUDE (id), row_number() OVER (PARTITION BY f.registration ORDER BY f.first_seen, f.id) AS leg
    FROM last_rows f LEFT JOIN times t ON f.id = t.id
    WHERE f.newest = 1 AND f.registration <> ''
), turns AS (
    SELECT a.registration, a.leg, a.destination AS airport_iata, a.id, b.id AS next_id, a.arr, b.dep,
           a.arr - a.planned_arr AS late_in, b.dep - b.planned_dep AS late_out
    FROM legs a JOIN legs b ON a.registration = b.registration AND b.leg = a.leg + 1 AND b.origin = a.destination
)
"""

AIRCRAFT_TURNAROUNDS_SQL = _ROTATIONS_SQL + """
SELECT registration, airport_iata, id, next_id, arr AS arrival_time, dep AS next_departure_time,
       (dep - arr) / 60.0 AS ground_minutes
FROM turns
"""

KNOCK_ON_DELAYS_SQL = _ROTATIONS_SQL + """
, passed AS (
    SELECT *, leg - row_number() OVER (PARTITION BY registration ORDER BY leg) AS chain
    FROM turns WHERE late_in > 900 AND late_out > 900
)
SELECT arg_min(id, leg) AS root_id, arg_max(next_id, leg) AS last_id, registration,
       arg_min(airport_iata, leg) AS airport_iata, count(*) AS n_delayed, sum(late_out / 60.0) AS delay_minutes
FROM passed GROUP BY registration, chain
"""
