"""Take-offs and landings from polls as they land, corrected by polls that land late.

Spark's state store keeps the distinct sightings of every flight: at most a few per poll, so a
flight's state is bounded by the number of polls that track it. A micro-batch emits the flights it
touched with all their sightings, from which their events are derived anew and stored as one row
per flight and batch. The newest row of a flight replaces its earlier ones, so a late poll can
move, split or withdraw events. Batches are stored once each, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.streaming.common import BATCH_COLUMN, position_stream, read_batches, run_until_caught_up, write_batch

_EVENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "events",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("event", T.StringType()),
                        T.StructField("seen_before", T.LongType()),
                        T.StructField("seen_after", T.LongType()),
                        T.StructField("airport_iata", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def events_of_flights(sightings: DataFrame) -> DataFrame:
    """(id, events) from (id, seen), where ``seen`` lists all sightings of a flight.

    A flight is airborne in a poll if any of its rows says so, else on the ground if any does, else
    not seen. An event lies between two neighbouring polls that differ; its airport is the smallest
    code among the rows of the later one.
    """
    polls = (
        sightings.select("id", F.inline("seen"))
        .groupBy("id", "snapshot_epoch")
        .agg(
            F.min("on_ground").alias("on_ground"),
            F.min("origin_airport_iata").alias("origin"),
            F.min("destination_airport_iata").alias("destination"),
        )
        .where(F.col("on_ground").isNotNull())
    )
    order = Window.partitionBy("id").orderBy("snapshot_epoch")
    before = polls.withColumns(
        {"was_on_ground": F.lag("on_ground").over(order), "seen_before": F.lag("snapshot_epoch").over(order)}
    )
    took_off = F.col("on_ground") == 0
    event = F.struct(
        F.when(took_off, "takeoff").otherwise("landing").alias("event"),
        "seen_before",
        F.col("snapshot_epoch").alias("seen_after"),
        F.when(took_off, F.col("origin")).otherwise(F.col("destination")).alias("airport_iata"),
    )
    changed = F.when(F.col("on_ground") != F.col("was_on_ground"), event)
    return before.groupBy("id").agg(F.collect_list(changed).alias("events"))


def stream_flight_events(
    spark: SparkSession, landing_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Bring the event table at ``table`` up to date with the position files in ``landing_dir``."""
    state = F.when(F.col("on_ground").isin(0, 1), F.col("on_ground")).alias("on_ground")
    sighting = F.struct("snapshot_epoch", state, "origin_airport_iata", "destination_airport_iata")
    rows = position_stream(spark, landing_dir, max_files_per_trigger)
    sightings = rows.groupBy("id").agg(F.collect_set(sighting).alias("seen"))
    writer = sightings.writeStream.outputMode("update").foreachBatch(
        lambda df, batch: write_batch(events_of_flights(df), table, batch)
    )
    run_until_caught_up(writer, checkpoint)


def read_flight_events(spark: SparkSession, table: str) -> DataFrame:
    """(id, event, seen_before, seen_after, airport_iata): the events as the newest batches left them."""
    newest = read_batches(spark, table, _EVENTS).groupBy("id").agg(F.max_by("events", BATCH_COLUMN).alias("events"))
    return newest.select("id", F.inline("events"))
