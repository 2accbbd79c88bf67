"""Documents drawn so that they resemble a target, by importance resampling on hashed word n-grams.

Every text, of the documents and of the target, is scanned once for its runs of one to three words. All
that is not part of a word is first written as one space. An overlapped regular expression then matches
before every word and looks ahead: its groups are the runs that start there, which go straight into CRC-32
hashes. The hashes fall into buckets, and a bucket gains weight by how much more often the target uses it. Random Gumbel
noise, fixed by each document's id, turns the highest sums of gains into a draw without replacement.

Buckets of the documents are stored, packed, when they are first counted, so that no text is scanned twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from operator import methodcaller
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.common import read_table, settled

BUCKETS = 10_000

#: Documents of fewer words are never drawn.
MIN_WORDS = 20

#: Lower case for A-Z, itself for 0-9, a-z and all bytes outside ASCII, and a space for the rest.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()

#: Three, two and one words from a word's beginning on, or as many as are left.
RUNS = regex.compile(rb" (?=((([^ ]++)(?: [^ ]++)?+)(?: [^ ]++)?+))")

#: Ranges into which drawn documents are dealt to be numbered.
RANK_RANGES = 200


def feature_buckets(text: str | None) -> tuple[np.ndarray, int]:
    """The bucket of every run of one to three words of ``text``, repeats kept, and the number of words."""
    words = b" ".join([b"", *(text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()])
    found = map(methodcaller("groups"), RUNS.finditer(words, overlapped=True))
    hashes = np.fromiter(map(crc32, chain.from_iterable(found)), np.uint32)
    runs = (hashes % BUCKETS).astype(np.uint16).reshape(-1, 3)
    # The last two words have no longer runs of their own.
    return np.concatenate([runs[: max(0, len(runs) - shorter), 2 - shorter] for shorter in range(3)]), len(runs)


def _scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [feature_buckets(t) for t in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "n_words": [n for _, n in found], "buckets": [b.tobytes() for b, _ in found]})


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for packed in batch["buckets"]:
            total += np.bincount(np.frombuffer(packed, np.uint16), minlength=BUCKETS)
    yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})


def bucket_counts(scanned: DataFrame) -> np.ndarray:
    """How many features of all of ``scanned`` fall into each bucket. Tasks add up their rows first."""
    counts = scanned.select("buckets").mapInPandas(_counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.collect():  # BUCKETS rows
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of a bucket's share in the target to that in the source, rounded down.

    Each bucket counts once more than it occurs, so that none is empty.
    """
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())])


def resemblance(docs: DataFrame, target: DataFrame, seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) for every row of ``docs``.

    ``weight`` sums the gains of the document's features; it is 0 for null texts and those without words.
    ``score`` adds the noise of the id, so that rows with equal ids share it; null ids count as empty text.
    """
    schema = "doc_id string, n_words long, buckets binary"
    as_text = lambda df: df.select(df["text"])
    # Ids travel as text, so that no null turns the others into floating-point numbers.
    scanned = settled(docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(_scanned, schema), "target_sampling")
    wanted = as_text(target).select(F.lit("").alias("doc_id"), "text").mapInPandas(_scanned, schema)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(scanned), bucket_counts(wanted)))

    @F.pandas_udf("long")
    def weight(packed: pd.Series) -> pd.Series:
        return pd.Series([gains.value[np.frombuffer(p, np.uint16)].sum() for p in packed], dtype="int64")

    key = F.concat(F.lit(f"{seed}:"), F.coalesce("doc_id", F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    return scanned.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_words",
        F.octet_length("buckets").cast("long").alias("bytes"), weight("buckets").alias("weight"), noise.alias("noise"),
    ).select("doc_id", "n_words", F.expr("bytes div 2").alias("n_features"), "weight", (F.col("weight") + F.col("noise")).alias("score"))


def draw_best(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the highest scores, null for rows that are not drawn.

    ``percent`` of the rows with MIN_WORDS words are drawn, rounded down. The smaller doc_id wins a tie. Rows
    are dealt into ranges of scores, whose sizes say where the numbers of each range start.
    """
    scored = settled(scored, "target_sampling")
    able = scored.where(F.col("n_words") >= MIN_WORDS)
    to_draw = able.count() * percent // 100
    edges = able.approxQuantile("score", [i / RANK_RANGES for i in range(1, RANK_RANGES)], 0.25 / RANK_RANGES) if to_draw else []
    above = F.array_size(F.filter(F.array(*[F.lit(e) for e in sorted(set(edges))]).cast("array<double>"), lambda e: e > F.col("score")))
    dealt = scored.withColumn("range", F.when(F.col("n_words") >= MIN_WORDS, above))
    sizes = dealt.where("range is not null").groupBy("range").count()
    before = F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("range", F.coalesce(before, F.lit(0)).alias("before"))  # RANK_RANGES rows
    placed = dealt.join(F.broadcast(starts), "range", "left")
    reached = placed.where(F.col("before") < to_draw)
    rank = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(F.desc("score"), "doc_id"))
    drawn = reached.withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= to_draw, F.col("rank")))
    rest = placed.where(F.coalesce(F.col("before") >= to_draw, F.lit(True))).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select(*scored.columns, "rank")


def draw_resembling(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``; ``rank`` is null for those not drawn."""
    return draw_best(resemblance(docs, target, seed), percent).drop("n_words")


def run_benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw of 5% of ``documents`` that resemble the texts of ``benchmark``."""
    return draw_resembling(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
