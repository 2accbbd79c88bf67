"""Top-k helpers.

A global top-k is a sort followed directly by a limit, which Spark plans as
TakeOrderedAndProject (each task keeps k rows, no full sort). A per-group top-k compares
``row_number`` with a literal, which Spark plans with a WindowGroupLimit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def ranked(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``row_number`` over ``order`` within each ``partition`` group, as an int column."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_per_group(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k in ``name``."""
    return ranked(df, partition, order, name).where(F.col(name) <= F.lit(k))


def ranked_globally(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with their 1-based position in ``name``.

    The limit runs first (TakeOrderedAndProject), so the unpartitioned window only ever sees
    ``k`` rows.
    """
    head = top_rows(df, order, k)
    w = Window.orderBy(*order)
    return head.withColumn(name, F.row_number().over(w).cast("int"))
