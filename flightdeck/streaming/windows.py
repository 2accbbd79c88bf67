"""Distinct flights per airline per UTC day, closed six hours after the day ends.

The event time of a row is its poll time. A row is too late when a row landed strictly before
it (smaller ingested_at) already carried a poll time at or beyond the end of the row's day plus
the allowed lateness. Spark's built-in watermark advances between micro-batches and decides
lateness against the previous batch's watermark, so its drops depend on how rows are batched.
This job keeps its own watermark instead, computed per landing inside each micro-batch, which
makes the result independent of batch sizes:

* a small progress table records the greatest poll time after every batch;
* within a batch, the greatest poll time landed before each distinct ingested_at is a running
  maximum over the batch's landing times (a small table: one row per landing time);
* late rows are counted per (day, airline) into a side table;
* kept (day, airline, id) keys go to a ledger partitioned by day, skipping keys already there;
* a day whose end plus the lateness is at or below the watermark is closed: its distinct counts
  are emitted once to the output table. The watermark only grows, so each batch closes exactly
  the days between the previous watermark and the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions import utc_time
from flightdeck.operators.dimensions import bounded_broadcast
from flightdeck.streaming.common import foreach_batch_until_caught_up, position_stream, read_batches, write_batch

DAY_SECONDS = 86_400

# Allowed lateness after a window ends, in seconds.
LATENESS_SECONDS = 6 * 3600

_PROGRESS = T.StructType([T.StructField("max_epoch", T.LongType())])
_KEYS = T.StructType(
    [T.StructField("airline_iata", T.StringType()), T.StructField("id", T.StringType()), T.StructField("window_epoch", T.LongType())]
)
_COUNTS = T.StructType(
    [
        T.StructField("airline_iata", T.StringType()),
        T.StructField("n_flights", T.LongType()),
        T.StructField("window_epoch", T.LongType()),
    ]
)
_LATE = T.StructType(
    [
        T.StructField("window_epoch", T.LongType()),
        T.StructField("airline_iata", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def _window_epoch(epoch_col):
    return (F.floor(epoch_col / DAY_SECONDS) * DAY_SECONDS).cast("bigint")


def process_batch(batch: DataFrame, batch_id: int, root: str, lateness: int = LATENESS_SECONDS) -> None:
    spark = batch.sparkSession
    prev = read_batches(spark, f"{root}/progress", _PROGRESS, before=batch_id).agg(F.max("max_epoch")).first()[0]
    rows = batch.where(F.col("airline_iata").isNotNull()).select(
        "snapshot_epoch", "ingested_at", "airline_iata", "id"
    ).withColumn("window_epoch", _window_epoch(F.col("snapshot_epoch")))
    # Greatest poll time landed strictly before each landing time of this batch, seeded with the
    # previous batches' maximum. Rows without an airline are ignored here too.
    landings = rows.groupBy("ingested_at").agg(F.max("snapshot_epoch").alias("_m"))
    before = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    landings = landings.select(
        "ingested_at", F.greatest(F.max("_m").over(before), F.lit(prev).cast("bigint")).alias("_seen")
    )
    marked = rows.join(bounded_broadcast(landings), "ingested_at")
    late = F.coalesce(F.col("_seen") >= F.col("window_epoch") + DAY_SECONDS + lateness, F.lit(False))
    marked = marked.withColumn("_late", late).persist()
    try:
        write_batch(
            marked.where("_late").groupBy("window_epoch", "airline_iata").agg(F.count(F.lit(1)).alias("n_rows")),
            f"{root}/late",
            batch_id,
        )
        kept = marked.where(~F.col("_late")).select("window_epoch", "airline_iata", "id").distinct()
        windows = [r[0] for r in kept.select("window_epoch").distinct().collect()]
        seen = read_batches(spark, f"{root}/keys", _KEYS, before=batch_id).where(F.col("window_epoch").isin(windows))
        fresh = kept.join(seen.select("window_epoch", "airline_iata", "id"), ["window_epoch", "airline_iata", "id"], "left_anti")
        write_batch(fresh.select("airline_iata", "id", "window_epoch"), f"{root}/keys", batch_id, ["window_epoch"])
        top = marked.agg(F.max("snapshot_epoch")).first()[0]
    finally:
        marked.unpersist()
    known = [v for v in (prev, top) if v is not None]
    new_max = max(known) if known else None
    write_batch(spark.createDataFrame([(new_max,)], _PROGRESS), f"{root}/progress", batch_id)
    if new_max is None:
        return
    # Close every day whose end plus the lateness is at or below the watermark. Days at or below
    # the previous watermark were closed by earlier batches, so only the days between the two
    # watermarks are read back (a partition range of the key ledger).
    limit = new_max - lateness - DAY_SECONDS
    keys = read_batches(spark, f"{root}/keys", _KEYS, before=batch_id + 1).where(F.col("window_epoch") <= limit)
    if prev is not None:
        keys = keys.where(F.col("window_epoch") > prev - lateness - DAY_SECONDS)
    counts = keys.groupBy("window_epoch", "airline_iata").agg(F.countDistinct("id").alias("n_flights"))
    write_batch(counts.select("airline_iata", "n_flights", "window_epoch"), f"{root}/out", batch_id, ["window_epoch"])


def stream_daily_airline_flights(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    lateness: int = LATENESS_SECONDS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume landed position files, emitting each closed (day, airline) count once."""
    stream = position_stream(spark, landing_dir, max_files_per_trigger)
    foreach_batch_until_caught_up(stream, lambda df, b: process_batch(df, b, root, lateness), checkpoint)


def _window_start(col):
    return utc_time(col).alias("window_start")


def read_closed_windows(spark: SparkSession, root: str) -> DataFrame:
    """(window_start, airline_iata, n_flights) of the days already closed and emitted."""
    out = read_batches(spark, f"{root}/out", _COUNTS)
    return out.select(_window_start(F.col("window_epoch")), "airline_iata", "n_flights")


def read_open_windows(spark: SparkSession, root: str) -> DataFrame:
    """Current distinct counts of the days not closed yet (they may still grow)."""
    emitted = read_batches(spark, f"{root}/out", _COUNTS).select("window_epoch").distinct()
    keys = read_batches(spark, f"{root}/keys", _KEYS).join(emitted, "window_epoch", "left_anti")
    counts = keys.groupBy("window_epoch", "airline_iata").agg(F.countDistinct("id").alias("n_flights"))
    return counts.select(_window_start(F.col("window_epoch")), "airline_iata", "n_flights")


def read_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Side output: rows dropped as too late, per window and airline."""
    late = read_batches(spark, f"{root}/late", _LATE)
    return late.groupBy(_window_start(F.col("window_epoch")), "airline_iata").agg(F.sum("n_rows").alias("n_rows"))
