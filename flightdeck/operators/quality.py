"""Data-quality steps: fill counts, dropping empty columns, rule checks, deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _filled(c: str) -> Column:
    col = F.col(f"`{c}`")
    return col.isNotNull() & (col.cast("string") != F.lit(""))


def column_fill_counts(df: DataFrame) -> DataFrame:
    """(column_name, n_filled, n_rows): values neither NULL nor empty text, for every column.

    One scan: a single aggregate of ``count_if`` per column, unpivoted to one row per column.
    A string of spaces counts as filled; numbers and timestamps count whenever not NULL.
    """
    names = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__n_rows"),
        *[F.count_if(_filled(c)).alias(f"__f{i}") for i, c in enumerate(names)],
    )
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__f{i}").alias("n_filled")) for i, c in enumerate(names)])
    )
    return wide.select(pairs.alias("p"), F.col("__n_rows").alias("n_rows")).select(
        "p.column_name", "p.n_filled", "n_rows"
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """``df`` without the columns that are NULL or empty in every row; rows and order kept.

    The only step whose output schema depends on the data: one aggregate finds the filled
    columns, then a projection keeps them.
    """
    counts = {r["column_name"]: r["n_filled"] for r in column_fill_counts(df).collect()}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if counts.get(c, 0) > 0])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``; among rows tied on ``order`` any one.

    ``row_number() = 1`` is planned with a WindowGroupLimit before the shuffle, so each task
    forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


# Rule names of the position checks, with the condition under which a row fails each one.
def position_rules() -> list[tuple[str, Column]]:
    lat, lon = F.col("latitude"), F.col("longitude")
    return [
        ("lat_range", lat.isNull() | (lat < -90) | (lat > 90)),
        ("lon_range", lon.isNull() | (lon < -180) | (lon > 180)),
        ("heading_range", (F.col("heading") < 0) | (F.col("heading") > 359)),
        ("on_ground_flag", F.col("on_ground").isNull() | ~F.col("on_ground").isin(0, 1)),
        ("altitude_negative", F.col("altitude") < 0),
        ("time_after_poll", F.col("time") > F.col("snapshot_epoch")),
        ("id_format", ~F.coalesce(F.col("id").rlike("^[0-9a-f]{8}$"), F.lit(False))),
    ]


def with_failed_rules(df: DataFrame) -> DataFrame:
    """``df`` plus ``failed``: the array of rule names the row breaks (empty when valid)."""
    checks = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in position_rules()]
    return df.withColumn("failed", F.filter(F.array(*checks), lambda x: x.isNotNull()))
