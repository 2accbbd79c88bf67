"""Indicators kept current as polls land in the raw zone.

Polls replace each other, so a running count over the stream would be wrong: the indicators are
defined by the newest poll. Each micro-batch is therefore a signal. Its rows are added to the
landed table (partitioned by poll, written once per batch), and when the batch can change an
indicator (it holds rows of a poll at least as new as the newest one, or a timed poll at least as
new as the newest timed one), every indicator is recomputed from the landed table and its file
replaced by a new version. A batch of older late polls changes nothing and is skipped; after a
backlog, one batch covers all the missed runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck import schemas
from flightdeck.operators.polls import poll
from flightdeck.plans.indicators import newest_fetched_documents
from flightdeck.plans.refresh import IndicatorInputs, refresh_indicators
from flightdeck.sources.airports import airport_dimension
from flightdeck.sources.versions import read_version, write_version
from flightdeck.streaming.common import foreach_batch_until_caught_up, position_stream, read_batches, write_batch

_LANDED = T.StructType(
    [f for f in schemas.FLIGHT_POSITIONS.fields if f.name != "snapshot_epoch"]
    + [T.StructField("snapshot_epoch", T.LongType())]
)
_PROGRESS = T.StructType(
    [T.StructField("newest", T.LongType()), T.StructField("newest_timed", T.LongType())]
)


def refresh_batch(
    batch: DataFrame,
    batch_id: int,
    root: str,
    details: DataFrame,
    airports_raw: DataFrame,
    airlines: DataFrame,
    country_continents: DataFrame,
) -> None:
    spark = batch.sparkSession
    write_batch(batch.select(*[f.name for f in _LANDED.fields]), f"{root}/landed", batch_id, ["snapshot_epoch"])
    before = read_batches(spark, f"{root}/progress", _PROGRESS, before=batch_id).agg(
        F.max("newest").alias("n"), F.max("newest_timed").alias("t")
    ).first()
    seen = batch.agg(
        F.max("snapshot_epoch").alias("n"),
        F.max(F.when(F.col("departure_time").isNotNull(), F.col("snapshot_epoch"))).alias("t"),
    ).first()
    polls = [v for v in (before["n"], seen["n"]) if v is not None]
    newest = max(polls) if polls else None
    timed = [v for v in (before["t"], seen["t"]) if v is not None]
    newest_timed = max(timed) if timed else None
    write_batch(spark.createDataFrame([(newest, newest_timed)], _PROGRESS), f"{root}/progress", batch_id)
    changes = before["n"] is None or (seen["n"] is not None and seen["n"] >= before["n"])
    changes = changes or (seen["t"] is not None and (before["t"] is None or seen["t"] >= before["t"]))
    if not changes:
        return
    landed = read_batches(spark, f"{root}/landed", _LANDED, before=batch_id + 1).select(*schemas.POSITION_COLUMNS)
    # The newest polls are known from the progress table, so the landed table is only read
    # through partition filters on snapshot_epoch.
    inputs = IndicatorInputs(
        poll_rows=poll(landed, newest),
        timed_poll=poll(landed, newest_timed),
        documents=newest_fetched_documents(details),
        dimension=airport_dimension(airports_raw, country_continents),
        airlines=airlines,
    )
    counts = refresh_indicators(spark, inputs, f"{root}/indicators")
    write_version(counts, f"{root}/counts")


def incremental_refresh(
    spark: SparkSession,
    landing_dir: str,
    details: DataFrame,
    airports_raw: DataFrame,
    airlines: DataFrame,
    country_continents: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume landed position files and keep the indicator files under ``root/indicators``
    current; stops once caught up."""
    stream = position_stream(spark, landing_dir, max_files_per_trigger)
    foreach_batch_until_caught_up(
        stream,
        lambda df, b: refresh_batch(df, b, root, details, airports_raw, airlines, country_continents),
        checkpoint,
    )


def read_refresh_counts(spark: SparkSession, root: str) -> DataFrame:
    """(indicator, n_rows) of the last refresh."""
    return read_version(spark, f"{root}/counts", schemas.INDICATOR_COUNTS)
