"""Stream sources, runs until caught up, and idempotent per-batch tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from flightdeck import schemas
from flightdeck.operators.dimensions import bounded_broadcast
from flightdeck.sources.paths import if_exists


def file_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``landing_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def position_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, landing_dir, schemas.FLIGHT_POSITIONS, max_files_per_trigger)


def detail_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, landing_dir, schemas.FLIGHT_DETAILS, max_files_per_trigger)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start ``writer`` with an available-now trigger and wait until it has consumed everything."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def foreach_batch_until_caught_up(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    run_until_caught_up(stream.writeStream.foreachBatch(handle), checkpoint)


BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
_COMMITS = T.StructType([T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(ATTEMPT_COLUMN, T.StringType())])


def _commits(spark: SparkSession, path: str) -> DataFrame:
    found = if_exists(lambda: spark.read.schema(_COMMITS).parquet(f"{path}/_commits"))
    return spark.createDataFrame([], _COMMITS) if found is None else found


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Write one micro-batch's rows under ``path`` exactly once; returns False when the batch
    was already committed by an earlier attempt.

    Rows go to a fresh attempt partition (``batch_id=B/attempt=<id>``), then a marker naming
    that attempt is appended to ``path/_commits``. Readers only see committed attempts, so an
    attempt cut short leaves files nobody reads, and nothing is ever deleted or overwritten.
    """
    spark = df.sparkSession
    if not _commits(spark, path).where(F.col(BATCH_COLUMN) == F.lit(batch_id)).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .withColumn(ATTEMPT_COLUMN, F.lit(attempt))
        .write.mode("append")
        .partitionBy(*partition_by, BATCH_COLUMN, ATTEMPT_COLUMN)
        .parquet(path)
    )
    spark.createDataFrame([(batch_id, attempt)], _COMMITS).write.mode("append").parquet(f"{path}/_commits")
    return True


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Committed rows written by ``write_batch`` for batches before ``before`` (all when None); no
    rows when nothing was written yet. ``schema`` lists the data and partition columns.

    When two attempts of a batch were both committed (a restart re-ran a batch whose marker had
    landed), the first committed attempt is the one read.
    """
    names = schema.fieldNames()
    fields = [f for f in schema.fields if f.name not in (BATCH_COLUMN, ATTEMPT_COLUMN)]
    full = T.StructType(fields + list(_COMMITS.fields))
    df = if_exists(lambda: spark.read.schema(full).parquet(path))
    if df is None:
        df = spark.createDataFrame([], full)
    chosen = _commits(spark, path).groupBy(BATCH_COLUMN).agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < F.lit(before))
        chosen = chosen.where(F.col(BATCH_COLUMN) < F.lit(before))
    kept = df.join(bounded_broadcast(chosen), [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi")
    return kept.select(*[c for c in names if c != ATTEMPT_COLUMN] + ([] if BATCH_COLUMN in names else [BATCH_COLUMN]))
