"""Contiguous shards of nearly equal byte size.

Documents get one global order, and each shard is a contiguous piece of it. The order is made of
a fixed number of ranges, each a function of a document's text and id. One pass sums bytes and
rows per range; the running totals of those sums say where every range starts, and a window
inside each range completes the global prefix sum of every document. Cutting that prefix sum at
equal targets gives the shards. No task ever sees more than one range, and a text with very many
copies is spread over ``COPY_RANGES`` of them. Equal texts are neighbours in the order, so that
all but a few groups of copies share a shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.common import read_table

#: Ranges by text hash, and the ranges into which the copies of one text are spread.
TEXT_RANGES, COPY_RANGES = 256, 64

#: Bytes that a stored document takes besides its text.
RECORD_OVERHEAD = 16


def shard_documents(docs: DataFrame, n_shards: int, overhead: int = RECORD_OVERHEAD) -> DataFrame:
    """Every row of ``docs`` with ``size`` (bytes), ``shard`` (0 to ``n_shards - 1``) and ``slot``.

    Slots number the rows of a shard from 0 without gaps. A shard's bytes differ from an equal
    share by less than the largest document. A null text has no bytes beside the overhead.
    Repeated rows each get a slot of their own. An empty table gives no rows. Input columns named
    ``size``, ``shard`` or ``slot`` are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.struct([docs[c] for c in docs.columns if c.lower() not in ("size", "shard", "slot")]).alias("row"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.xxhash64(text).alias("text_hash"),
        F.xxhash64("doc_id").alias("id_hash"),
    ).withColumn(
        "range", (F.pmod("text_hash", F.lit(TEXT_RANGES)) * COPY_RANGES + F.pmod("id_hash", F.lit(COPY_RANGES))).cast("int")
    )
    so_far = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    starts = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(so_far), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    in_range = Window.partitionBy("range").orderBy("text_hash", "id_hash")
    before = F.col("bytes_before") + F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (
        rows.join(F.broadcast(starts), "range")  # at most TEXT_RANGES * COPY_RANGES rows
        .withColumn("before", before)
        .withColumn("place", F.col("rows_before") + F.row_number().over(in_range) - 1)
        .withColumn("shard", F.expr(f"cast(least({n_shards} - 1, (2 * before + size) * {n_shards} div (2 * all_bytes)) as int)"))
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(first), "shard").select(  # n_shards rows
        "row.*", "size", "shard", (F.col("place") - F.col("first_place")).alias("slot")
    )


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes: (doc_id, size, text_crc32, law, shard, slot, grown_shard).

    ``law`` names what is balanced. ``grown_shard`` is null: shards cut by bytes move when their
    number changes.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    checked = docs.withColumn("text_crc32", F.crc32(F.coalesce(F.col("text"), F.lit(""))))
    return shard_documents(checked, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
