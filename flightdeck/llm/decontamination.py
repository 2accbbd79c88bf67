"""Finding documents that hold benchmark items, also with their passages in another order.

Greedy string tiling: an item is covered with non-overlapping pieces of a document, the longest
first, each of at least ``min_run`` words. An item counts as leaked when the pieces cover enough of
its words, wherever they stand in the document. Running hashes of ``min_run`` words find the places
where a piece can start, so only documents that share such a run with an item are tiled. Case and
punctuation are ignored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import read_table
from flightdeck.llm.shingles import hash_runs, hash_words

#: 1 for ASCII letters and digits and for every byte of other characters.
WORD_BYTES = bytes(int(b >= 128 or chr(b).isalnum()) for b in range(256))

#: Benchmark text that one pass over the documents holds in memory, in bytes.
BLOCK_BYTES = 16 << 20

FILTER_BITS = 22


def _words(text: str | None) -> np.ndarray:
    return hash_words((text or "").lower().encode("utf-8", "surrogatepass"), WORD_BYTES)


def covered_words(item: np.ndarray, text: np.ndarray, min_run: int) -> int:
    """How many words of ``item`` greedy tiling covers with pieces of ``text`` (arrays of word hashes)."""
    min_run = min(min_run, len(item))
    if not min_run or len(text) < min_run:
        return 0
    item_runs, text_runs = hash_runs(item, min_run), hash_runs(text, min_run)
    places = np.flatnonzero(np.isin(text_runs, item_runs))
    starts = [(p, q) for p in places for q in np.flatnonzero(item_runs == text_runs[p])]
    if not starts:
        return 0
    p, q = np.array(starts).T
    # One more word on both sides that is equal to nothing ends every piece.
    item_end, text_end = len(item), len(text)
    free_item, free_text = np.ones(item_end + 1, bool), np.ones(text_end + 1, bool)
    free_item[item_end] = free_text[text_end] = False
    while len(p):
        length = np.full(len(p), min_run)
        growing = np.arange(len(p))
        while len(growing):
            i, t = np.minimum(q[growing] + length[growing], item_end), np.minimum(p[growing] + length[growing], text_end)
            same = free_item[i] & free_text[t]
            same[same] = item[i[same]] == text[t[same]]
            growing = growing[same]
            length[growing] += 1
        best = int(np.argmax(length))
        free_item[q[best] : q[best] + length[best]] = False
        free_text[p[best] : p[best] + length[best]] = False
        open_starts = np.ones(len(p), bool)
        for k in range(min_run):
            open_starts &= free_item[q + k] & free_text[p + k]
        p, q = p[open_starts], q[open_starts]
    return item_end - int(free_item[:item_end].sum())


class BenchmarkIndex:
    """The word runs of some benchmark items, to look up those that a text may hold.

    Items are told apart by their row, as ids can be null or repeated; equal rows are one item.
    """

    def __init__(self, items: list[tuple[int | None, str]], min_run: int):
        self.min_run = min_run
        rows = list(dict.fromkeys(items))
        self.names = [name for name, _ in rows]
        self.items = {row: words for row, (_, text) in enumerate(rows) if len(words := _words(text))}
        self.by_run: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for row, words in self.items.items():
            length = min(min_run, len(words))
            for run in hash_runs(words, length).tolist():
                self.by_run[length][run].add(row)
        self.filters = {}
        for length, runs in self.by_run.items():
            self.filters[length] = np.zeros(1 << FILTER_BITS, bool)
            self.filters[length][np.fromiter(runs, np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
        self.by_run = {length: dict(runs) for length, runs in self.by_run.items()}

    def leaks(self, text: str | None, min_coverage: float) -> list[tuple[int | None, float]]:
        """(item id, covered share) of the items that ``text`` covers well enough."""
        words = _words(text)
        rows: set[int] = set()
        for length, runs in self.by_run.items():
            if len(words) >= length:
                own = hash_runs(words, length)
                for run in set(own[self.filters[length][own >> np.uint64(64 - FILTER_BITS)]].tolist()):
                    rows |= runs.get(run, set())
        shares = {r: covered_words(self.items[r], words, self.min_run) / len(self.items[r]) for r in sorted(rows)}
        return [(self.names[r], share) for r, share in shares.items() if share >= min_coverage]


def benchmark_blocks(benchmark: DataFrame, min_run: int) -> Iterator[BenchmarkIndex]:
    """Indexes of all benchmark items, each of a block that fits in memory."""
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield BenchmarkIndex([(r["item_id"], r["text"]) for r in rows], min_run)


def _scan(index: Broadcast[BenchmarkIndex], min_coverage: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(d, *leak) for d, t in zip(batch["doc_id"], batch["text"]) for leak in index.value.leaks(t, min_coverage)]
            items = pd.array([item for _, item, _ in rows], dtype="Int64")  # exact next to nulls
            yield pd.DataFrame({"doc_id": [r[0] for r in rows], "item_id": items, "coverage": [r[2] for r in rows]})

    return run


def _clean(index: Broadcast[BenchmarkIndex], min_coverage: float):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not index.value.leaks(t, min_coverage) for t in texts], dtype=bool)

    return clean


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_run: int = 5, min_coverage: float = 0.6) -> DataFrame:
    """(doc_id, item_id, coverage) for every document and benchmark item that it covers.

    ``coverage`` is the share of the item's words inside pieces of ``min_run`` or more words; an item
    with fewer words must appear whole. Null and empty texts match nothing. Rows that repeat a document
    repeat its result, and texts that share an item_id, also null, have a row each.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "doc_id long, item_id long, coverage double")
    for index in benchmark_blocks(benchmark, min_run):
        scan = _scan(spark.sparkContext.broadcast(index), min_coverage)
        found = found.union(docs.select("doc_id", "text").mapInPandas(scan, found.schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_run: int = 5, min_coverage: float = 0.6) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, in their own columns."""
    for index in benchmark_blocks(benchmark, min_run):
        docs = docs.where(_clean(docs.sparkSession.sparkContext.broadcast(index), min_coverage)("text"))
    return docs


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of its words found."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
