"""Streaming deduplication of polled rows and running per-poll counts.

Both keep a ledger of the (snapshot_epoch, id) keys already seen, partitioned by poll and batch.
A micro-batch only touches a few polls, so it reads back only those polls' partitions (the poll
list of a batch is small and becomes a partition filter), whatever the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck import schemas
from flightdeck.operators.quality import first_per_key
from flightdeck.streaming.common import (
    foreach_batch_until_caught_up,
    position_stream,
    read_batches,
    write_batch,
)

_KEY_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("snapshot_epoch", T.LongType())])


def _touched_polls(batch: DataFrame) -> list[int]:
    return [r[0] for r in batch.select("snapshot_epoch").distinct().collect()]


def _seen_keys(spark: SparkSession, path: str, schema: T.StructType, polls: list[int], batch_id: int) -> DataFrame:
    seen = read_batches(spark, path, schema, before=batch_id)
    return seen.where(F.col("snapshot_epoch").isin(polls)).select("snapshot_epoch", "id")


# ---------------------------------------------------------------------------------------------

_DEDUP_SCHEMA = T.StructType(
    [f for f in schemas.FLIGHT_POSITIONS.fields if f.name != "snapshot_epoch"]
    + [T.StructField("snapshot_epoch", T.LongType())]
)


def deduplicate_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Append to ``out`` the first landing of every key of ``batch`` not seen before."""
    spark = batch.sparkSession
    polls = _touched_polls(batch)
    if not polls:
        return
    firsts = first_per_key(batch, ["snapshot_epoch", "id"], [F.col("ingested_at").asc()])
    seen = _seen_keys(spark, out, _DEDUP_SCHEMA, polls, batch_id)
    fresh = firsts.join(seen, ["snapshot_epoch", "id"], "left_anti")
    write_batch(fresh, out, batch_id, partition_by=["snapshot_epoch"])


def stream_deduplicate_positions(
    spark: SparkSession, landing_dir: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Consume landed position files into ``out``: one row per (snapshot_epoch, id), the one
    with the least ingested_at, each key appended exactly once."""
    stream = position_stream(spark, landing_dir, max_files_per_trigger)
    foreach_batch_until_caught_up(stream, lambda df, b: deduplicate_batch(df, b, out), checkpoint)


def read_deduplicated(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, _DEDUP_SCHEMA).select(*schemas.POSITION_COLUMNS)


# ---------------------------------------------------------------------------------------------

_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_airborne", T.LongType()),
        T.StructField("n_flights", T.LongType()),
        T.StructField("snapshot_epoch", T.LongType()),
    ]
)


def count_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add ``batch``'s rows to the per-poll counters under ``root``.

    Row and airborne counts are summed as deltas; distinct flights count only keys never seen
    in earlier batches (the key ledger lives under ``root/keys``).
    """
    spark = batch.sparkSession
    polls = _touched_polls(batch)
    if not polls:
        return
    per_key = batch.groupBy("snapshot_epoch", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("on_ground") == 0).alias("airborne")
    )
    seen = _seen_keys(spark, f"{root}/keys", _KEY_SCHEMA, polls, batch_id).withColumn("_seen", F.lit(1))
    marked = per_key.join(seen, ["snapshot_epoch", "id"], "left").persist()
    try:
        write_batch(marked.where(F.col("_seen").isNull()).select("id", "snapshot_epoch"), f"{root}/keys", batch_id,
                    partition_by=["snapshot_epoch"])
        deltas = marked.groupBy("snapshot_epoch").agg(
            F.sum("rows").alias("n_rows"),
            F.sum("airborne").alias("n_airborne"),
            F.count_if(F.col("_seen").isNull()).alias("n_flights"),
        )
        write_batch(deltas.select("n_rows", "n_airborne", "n_flights", "snapshot_epoch"), f"{root}/deltas", batch_id)
    finally:
        marked.unpersist()


def stream_poll_counts(
    spark: SparkSession, landing_dir: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep per-poll row, airborne and distinct-flight counters current as position files land."""
    stream = position_stream(spark, landing_dir, max_files_per_trigger)
    foreach_batch_until_caught_up(stream, lambda df, b: count_batch(df, b, root), checkpoint)


def read_poll_counts(spark: SparkSession, root: str) -> DataFrame:
    """(snapshot_epoch, n_rows, n_airborne, n_flights): the counters summed over all batches."""
    deltas = read_batches(spark, f"{root}/deltas", _DELTA_SCHEMA)
    return deltas.groupBy("snapshot_epoch").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_airborne").alias("n_airborne"), F.sum("n_flights").alias("n_flights")
    )

