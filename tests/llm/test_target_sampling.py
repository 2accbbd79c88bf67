"""Importance resampling against a plain version that compares every document with the target."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from flightdeck.llm.target_sampling import draw_resembling
from tests.llm.helpers import ODD_TEXTS, documents, sentences


def features(text: str | None) -> list[int]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def draw(rows: list[tuple], target: list, percent: int) -> list[tuple]:
    """What draw_resembling returns for rows of (doc_id, text)."""
    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(features(text))
    for text in target:
        t.update(features(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    scored = []
    for doc_id, text in rows:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features(text)))
        scored.append((doc_id, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = [r for r in scored if r[1] >= 57]  # 20 words have 57 features
    best = sorted(able, key=lambda r: (-r[3], r[0]))[: len(able) * percent // 100]
    return [(*r, best.index(r) + 1 if r in best else None) for r in scored]


@pytest.mark.parametrize("percent", [5, 60])
def test_the_draw_equals_a_plain_version(spark, percent):
    target = [*sentences(1, 5, 30), None, ""]
    texts = sentences(2, 300, 25) + [f"Ünd {t.upper()}!\x00 \x7f{t}" for t in target[:5]] + ["19 " * 19, "20 " * 20, *ODD_TEXTS]
    texts += [t for t in sentences(3, 1, 40) for _ in range(60)]
    found = draw_resembling(documents(spark, texts), spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"), percent)
    expected = draw(list(enumerate(texts)), target, percent)
    assert sorted(tuple(r) for r in found.collect()) == expected
    if percent == 5:  # the five texts that hold a target text come first
        assert {r[0] for r in expected if r[4] and r[4] <= 5} == set(range(300, 305))


def test_odd_tables(spark):
    docs = documents(spark, [*sentences(4, 3, 30), "few"])
    nothing = docs.where("false")
    assert draw_resembling(nothing, docs).count() == 0
    assert {r["rank"] for r in draw_resembling(docs, nothing, 100).collect()} == {None, 1, 2, 3}
    repeated = docs.union(docs).union(docs.selectExpr("cast(null as long)", "text", "lang", "source", "shard", "text_hash"))
    ranks = [r["rank"] for r in draw_resembling(repeated, docs, 100).collect()]
    assert len(ranks) == 12 and sorted(r for r in ranks if r) == list(range(1, 10))
