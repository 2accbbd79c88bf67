"""Document quality by a generalised additive model with pairwise interactions.

Each text is described by a few numbers. Their ranges are cut into bins, and boosting visits the
numbers in turn: each visit fits a shallow tree to what the model still gets wrong, using that
number alone, and adds the tree's values to the number's table. Afterwards the pairs of numbers
that explain most of the remaining error get small two-way tables in the same manner. A score is
the sum of one entry per table, so every part of it can be read and drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import fold, labelled_sample, read_table

#: Labelled documents that the model is trained on, at most.
MAX_LABELLED = 6000

#: From this score on a document counts as good.
GOOD = 0.3

FEATURES = [
    "log_words", "word_bytes", "capital_share", "digit_share", "symbol_share", "mark_share",
    "wide_share", "distinct_words", "distinct_lines", "words_per_line",
]
BINS, PAIR_BINS = 32, 8

_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>{}[]\\^~=_"
_MARKS = b"!?"
_WIDE = bytes(range(128, 256))


def text_features(text: str | None) -> list[float]:
    """The numbers named in FEATURES; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    size, n = max(1, len(data)), max(1, len(words))
    share = lambda these: (len(data) - len(data.translate(None, these))) / size
    return [
        float(np.log1p(len(words))), (len(data) - len(words)) / n, share(_CAPITALS), share(_DIGITS), share(_SYMBOLS),
        share(_MARKS), share(_WIDE), len(set(words)) / n, len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)),
    ]


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]  # per feature: upper ends of all bins but the last
    tables: np.ndarray  # feature x bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair x bin x bin

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, j]) for j, e in enumerate(self.edges)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability (0 to 1) that each row of ``features`` is good."""
        bins = self.bins(features)
        total = self.base + self.tables[np.arange(len(self.edges)), bins].sum(axis=1)
        coarse = bins * PAIR_BINS // BINS
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def _sums(bins: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(bins, values, n)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """(gain, cut) of the best split of ordered bins with gradient sums ``g`` and weights ``h``."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum() ** 2 / (h.sum() + 1)
    cut = int(np.argmax(gain))
    return float(gain[cut]), cut + 1


def _shallow_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Values per bin of a tree with up to three leaves."""
    _, cut = _best_cut(g, h)
    ends = [0, cut, len(g)]
    options = [(*_best_cut(g[a:b], h[a:b]), a) for a, b in zip(ends, ends[1:]) if b - a > 1]
    if options:
        _, second, start = max(options)
        ends = sorted({*ends, start + second})
    values = np.empty(len(g))
    for a, b in zip(ends, ends[1:]):
        values[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return values


def fit_additive_model(
    features: np.ndarray, good: np.ndarray, rounds: int = 150, pairs: int = 4, rate: float = 0.1
) -> AdditiveModel:
    """Train on rows of ``features`` with labels ``good`` (0 or 1). Without rows every score is 0.5."""
    width = features.shape[1] if len(features) else len(FEATURES)
    if not len(features):
        return AdditiveModel(0.0, [np.empty(0)] * width, np.zeros((width, BINS)), [], np.empty((0, PAIR_BINS, PAIR_BINS)))
    mean = np.clip(good.mean(), 0.001, 0.999)
    edges = [np.quantile(features[:, j], np.linspace(0, 1, BINS + 1)[1:-1]) for j in range(width)]
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges, np.zeros((width, BINS)), [], np.empty((0, PAIR_BINS, PAIR_BINS)))
    bins = model.bins(features)
    total = np.full(len(good), model.base)
    for _ in range(rounds):
        for j in range(width):
            p = 1 / (1 + np.exp(-total))
            step = rate * _shallow_tree(_sums(bins[:, j], good - p, BINS), _sums(bins[:, j], p * (1 - p), BINS))
            model.tables[j] += step
            total += step[bins[:, j]]
    coarse = bins * PAIR_BINS // BINS
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(width), 2)}
    p = 1 / (1 + np.exp(-total))
    gain = {k: (_sums(c, good - p, PAIR_BINS**2) ** 2 / (_sums(c, p * (1 - p), PAIR_BINS**2) + 1)).sum() for k, c in cells.items()}
    model.pairs = sorted(gain, key=lambda k: (-gain[k], k))[:pairs]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(rounds // 3):
        for table, pair in zip(model.pair_tables, model.pairs):
            p = 1 / (1 + np.exp(-total))
            g, h = (_sums(cells[pair], v, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for v in (good - p, p * (1 - p)))
            _, cut = _best_cut(g.sum(axis=1), h.sum(axis=1))
            step = np.empty_like(table)
            for part in (slice(0, cut), slice(cut, PAIR_BINS)):
                step[part] = rate * _shallow_tree(g[part].sum(axis=0), h[part].sum(axis=0))
            table += step
            total += step.ravel()[cells[pair]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> AdditiveModel:
    """The model from ``labels.quality`` of at most ``max_rows`` documents outside fold 0 of five."""
    chosen = labelled_sample(labels, "quality", max_rows, fold(F.col("doc_id"), 5) != 0)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "good": batch["label"], "features": [text_features(t) for t in batch["text"]]})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_rows rows
    found = rows.mapInPandas(describe, "doc_id long, good int, features array<double>").collect()
    found = sorted(found, key=lambda r: (r["doc_id"], r["features"]))
    features = np.array([r["features"] for r in found], float).reshape(len(found), len(FEATURES))
    return fit_additive_model(features, np.array([r["good"] for r in found], float))


def quality_score(docs: DataFrame, model: AdditiveModel):
    """A function of a text column: the probability that ``model`` gives the text, also if null or empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        features = np.array([text_features(t) for t in texts], float).reshape(len(texts), len(FEATURES))
        return pd.Series(shared.value.score(features))

    return score


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score GOOD or more, in their own columns."""
    return docs.where(quality_score(docs, train_quality_model(docs, labels))("text") >= GOOD)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of all documents; the held-out fifth is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    score = quality_score(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
