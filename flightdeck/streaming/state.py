"""The current state of every flight, kept up to date as polls land.

A streaming aggregation keyed by flight id holds, in Spark's state store, the row with the
greatest (snapshot_epoch, ingested_at) seen so far. In update mode each micro-batch emits only
the flights whose state changed; they are appended to the state table's change log under the
batch id (written once per batch). A row from an older poll that lands later loses the comparison,
so it never overwrites newer state. The table's current content is the newest change of each id;
``compact_flight_state`` folds the log into a base version so that reads stay bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck import schemas
from flightdeck.sources.paths import if_exists
from flightdeck.sources.versions import read_version, write_version
from flightdeck.streaming.common import BATCH_COLUMN, position_stream, read_batches, run_until_caught_up, write_batch


def latest_rows(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per id, the row with the greatest (snapshot_epoch, ingested_at)."""
    row = F.struct(*[F.col(c) for c in schemas.POSITION_COLUMNS])
    order = F.struct("snapshot_epoch", "ingested_at")
    return stream.groupBy("id").agg(F.max_by(row, order).alias("r")).select("r.*")


def current_flight_state(
    spark: SparkSession, landing_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Merge landed position files into the keyed state table at ``table``."""
    changes = latest_rows(position_stream(spark, landing_dir, max_files_per_trigger))
    writer = changes.writeStream.outputMode("update").foreachBatch(lambda df, b: write_batch(df, table, b))
    run_until_caught_up(writer, checkpoint)


_BASE = "_base"
_THROUGH = "through_batch"
_BASE_SCHEMA = T.StructType(list(schemas.FLIGHT_POSITIONS.fields) + [T.StructField(_THROUGH, T.LongType())])


def _base(spark: SparkSession, table: str) -> tuple[DataFrame | None, int]:
    base = if_exists(lambda: read_version(spark, f"{table}/{_BASE}", _BASE_SCHEMA))
    if base is None:  # never compacted
        return None, -1
    through = base.agg(F.max(_THROUGH)).first()[0]
    return (base, -1) if through is None else (base, through)


def read_flight_state(spark: SparkSession, table: str) -> DataFrame:
    """One row per id: its newest change in the state table.

    Reads the newest compacted base (if any) plus the change-log batches committed after it;
    the log is partitioned by batch id, so older batches are pruned.
    """
    base, through = _base(spark, table)
    log = read_batches(spark, table, schemas.FLIGHT_POSITIONS).where(F.col(BATCH_COLUMN) > F.lit(through))
    if base is not None:
        log = log.unionByName(base.withColumnRenamed(_THROUGH, BATCH_COLUMN))
    row = F.struct(*[F.col(c) for c in schemas.POSITION_COLUMNS])
    newest = log.groupBy("id").agg(F.max_by(row, F.col(BATCH_COLUMN)).alias("r"))
    return newest.select("r.*")


def compact_flight_state(spark: SparkSession, table: str) -> int | None:
    """Fold the change log into a new base version (the newest row of every id so far); returns
    the last batch folded in, or None when nothing was committed yet. Readers then skip the
    folded batches; nothing is deleted."""
    last = read_batches(spark, table, schemas.FLIGHT_POSITIONS).agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return None
    current = read_flight_state(spark, table).withColumn(_THROUGH, F.lit(last).cast("bigint"))
    write_version(current, f"{table}/{_BASE}")
    return last
