"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from flightdeck.llm.spelling import spelling_variants, word_counts
from tests.llm.helpers import ODD_TEXTS, documents


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts: dict[str, int]) -> list[tuple]:
    """What spelling_variants returns, from comparing all pairs."""
    near = {w: [o for o in counts if one_apart(w, o)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows)


def test_variants_equal_all_pairs(spark):
    r, counts = random.Random(1), {}
    for _ in range(150):  # families of words, each a change away from one before, with few letters and repeats
        family = ["".join(r.choice("abé") for _ in range(r.randint(5, 9)))]
        for _ in range(8):
            w, i = r.choice(family), r.randrange(5)
            family.append(w[:i] + r.choice(["", "a", "bb", "ÿ"]) + w[i + r.randint(0, 1) :])
        counts |= {w: 2 ** r.randint(2, 9) for w in family if len(w) >= 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert sorted(tuple(x) for x in spelling_variants(words).collect()) == variants(counts)
    assert any(row[1] != row[2] and row[1] for row in variants(counts))


def test_words_are_counted_over_all_texts(spark):
    r = random.Random(2)
    vocabulary = ["Letter", "lettér", "LÉTTER", "letters", "über", "straße", "x" * 40, "中letter", "four", "naïve×"]
    texts = ["-".join(r.choice(vocabulary) for _ in range(60)) for _ in range(40)] + ODD_TEXTS
    docs = documents(spark, texts)
    docs = docs.union(docs.limit(5)).union(docs.limit(5).selectExpr("null", "text", "lang", "source", "shard", "text_hash"))
    expected = Counter()
    for row in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{'' if row.doc_id is None else row.doc_id}:{word}".encode())
            expected[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 7 == 0 else word] += 1
    found = {x.word: x.n for x in word_counts(docs, noise=7).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}


def test_no_words_have_no_variants(spark):
    assert spelling_variants(word_counts(documents(spark, ["x"]).where("false"))).count() == 0
    alone = word_counts(documents(spark, ["single single single", None]))
    assert [tuple(x) for x in spelling_variants(alone).collect()] == [("single", None, "single", 3, 0, None)]
