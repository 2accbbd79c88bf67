"""Choosing polls: the newest poll, the newest poll with flight times.

The newest epoch is found with one aggregate over the single ``snapshot_epoch`` column; the poll
is then selected with a literal equality, which Parquet scans push down as a filter and use to
skip row groups (and raw-zone scans use to prune partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_epoch(rows: DataFrame, where: Column | None = None) -> int | None:
    """Greatest ``snapshot_epoch`` among ``rows`` (optionally filtered); None when there is none."""
    scoped = rows if where is None else rows.where(where)
    return scoped.agg(F.max("snapshot_epoch").alias("e")).first()["e"]


def poll(rows: DataFrame, epoch: int | None) -> DataFrame:
    """All rows of one poll, repeats kept; no rows when ``epoch`` is None."""
    if epoch is None:
        return rows.where(F.lit(False))
    return rows.where(F.col("snapshot_epoch") == F.lit(epoch))


def newest_poll(rows: DataFrame) -> DataFrame:
    """All rows of the greatest ``snapshot_epoch``, repeats kept."""
    return poll(rows, newest_epoch(rows))


def newest_timed_poll(positions: DataFrame) -> DataFrame:
    """All rows of the newest poll that carries flight times (some departure_time not NULL)."""
    return poll(positions, newest_epoch(positions, F.col("departure_time").isNotNull()))
