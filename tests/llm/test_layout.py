"""Sharding and mixing: every row placed, balance and targets met, the same result each time."""

from __future__ import annotations

from collections import defaultdict

import pytest

from flightdeck.llm.mixing import draw, fill_targets, mix_documents, source_plans, with_repetitions, word_count
from flightdeck.llm.sharding import shard_documents
from tests.llm.helpers import ODD_TEXTS, documents, sentences


def test_shards_are_balanced_and_numbered_without_gaps(spark):
    texts = sentences(1, 150) + ["one copied text " * 9] * 100 + ODD_TEXTS[:4]
    rows = shard_documents(documents(spark, texts), 7).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts))) and len(shards) == 7
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert all(r.size == len((r.text or "").encode()) + 16 for r in rows)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)


def test_repeated_rows_get_places_of_their_own(spark):
    docs = documents(spark, ["a", "b"])
    rows = shard_documents(docs.union(docs).union(docs), 2).collect()
    assert len(rows) == 6 and len({(r["shard"], r.slot) for r in rows}) == 6


@pytest.mark.parametrize("run", [lambda d: shard_documents(d, 4), mix_documents])
def test_an_empty_table_stays_empty(spark, run):
    assert run(documents(spark, ["x"]).where("false")).count() == 0


def filled(sizes: list[float], weights: list[float], budget: float, most: float) -> list[float]:
    """Targets by clamping and sharing the excess again and again."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        share = (budget - sum(targets[i] for i in range(len(sizes)) if i not in open_)) / sum(weights[i] for i in open_)
        over = {i for i in open_ if share * weights[i] > most * sizes[i]}
        for i in over or open_:
            targets[i] = most * sizes[i] if over else share * weights[i]
        open_ = open_ - over if over else set()
    return targets


@pytest.mark.parametrize("share", [0.5, 1.5, 1.99, 3.0])
def test_targets_equal_repeated_clamping(spark, share):
    sizes, weights = [900, 10, 0, 400, 55, 200], [3.0, 1.0, 2.0, 3.0, 1.0, 2.0]
    rows = [(f"s{i}" if i else None, s, w) for i, (s, w) in enumerate(zip(sizes, weights))]
    found = {r.source: r.target for r in fill_targets(spark.createDataFrame(rows, "source string, source_size long, weight double"), share, 2).collect()}
    expected = filled(sizes, weights, share * sum(sizes), 2)
    assert [found[r[0]] for r in rows] == pytest.approx(expected)


def test_sources_reach_their_targets(spark):
    docs = documents(spark, sentences(2, 400, 20) + ODD_TEXTS[:3])
    sized = docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), draw(5).alias("draw"))
    rows = with_repetitions(sized, source_plans(sized, (3, 1, 2), 1.5, 2)).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r["size"] * r.repetitions
        target[r.source] = r.target
        assert r.repetitions <= 2
    assert len(rows) == 403 and all(abs(taken[s] - target[s]) <= 20 for s in target)
    once, again = (sorted(r.doc_id for r in mix_documents(docs, seed=5).collect()) for _ in range(2))
    assert once == again and len(once) == sum(r.repetitions for r in rows)
    assert mix_documents(docs).columns == docs.columns
