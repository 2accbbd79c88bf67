"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.session import fresh_dir

#: Whitespace that ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """The fold (0 to ``folds - 1``) of a row, from the CRC-32 of its key written as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def settled(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read the same rows however often they run, also after executors are lost.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def labelled_sample(labels: DataFrame, label: str, max_rows: int, keep: Column | None = None) -> DataFrame:
    """(doc_id, label as int) of at most ``max_rows`` labelled documents, chosen by a hash of the id."""
    rows = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if keep is not None:
        rows = rows.where(keep)
    rows = rows.select("doc_id", F.col(label).cast("int").alias("label"))
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
