"""Flight times joined onto polled rows as both positions and detail documents stream in.

A stream-stream inner join on (snapshot_epoch, id) with an event-time bound: a document pairs
with a polled row when it was fetched within one hour after the poll. Both sides carry a
watermark, so Spark can drop join state once no future row can match it; the watermark delay is
set above the latest expected landing so that late polls still find their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions import effective_arrival, utc_instant
from flightdeck.sources.details import parsed
from flightdeck.streaming.common import detail_stream, position_stream, run_until_caught_up

# How long after a poll a document may be fetched and still pair with it.
FETCH_WINDOW = "1 hour"

# Watermark delay on both streams: how late a poll or a document may land and still be joined.
LANDING_DELAY = "4 days"


def enrichment_join(positions: DataFrame, details: DataFrame, delay: str = LANDING_DELAY) -> DataFrame:
    """Streaming join of polled rows to parsable documents fetched within an hour of the poll."""
    polls = (
        positions.select("snapshot_epoch", "id")
        .withColumn("poll_time", F.timestamp_seconds("snapshot_epoch"))
        .withWatermark("poll_time", delay)
    )
    docs = parsed(details).where(F.col("parsable"))
    docs = docs.select(
        F.col("snapshot_epoch").alias("d_epoch"),
        F.col("id").alias("d_id"),
        "fetched_at",
        utc_instant(F.col("fetched_at")).alias("fetch_time"),
        F.col("doc.time.real.departure").alias("departure_time"),
        effective_arrival(F.col("doc.time.real.arrival"), F.col("doc.time.estimated.arrival")).alias("arrival_time"),
    ).withWatermark("fetch_time", delay)
    cond = (
        (polls["snapshot_epoch"] == docs["d_epoch"])
        & (polls["id"] == docs["d_id"])
        & (docs["fetch_time"] >= polls["poll_time"])
        & (docs["fetch_time"] <= polls["poll_time"] + F.expr(f"INTERVAL {FETCH_WINDOW}"))
    )
    return polls.join(docs, cond, "inner").select("snapshot_epoch", "id", "fetched_at", "departure_time", "arrival_time")


def stream_details_enrichment(
    spark: SparkSession,
    positions_dir: str,
    details_dir: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the enriched pairs to the Parquet table at ``out`` (exactly once, via the file
    sink's commit log)."""
    joined = enrichment_join(
        position_stream(spark, positions_dir, max_files_per_trigger),
        detail_stream(spark, details_dir, max_files_per_trigger),
    )
    run_until_caught_up(joined.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def read_enrichment(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("snapshot_epoch", "id", "fetched_at", "departure_time", "arrival_time")
