"""Near duplicates, repeated lines and benchmark leaks against brute force and planted cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flightdeck.llm import similarity_join
from flightdeck.llm.common import settled
from flightdeck.llm.components import connected_components
from flightdeck.llm.decontamination import covered_words, find_leaks, without_leaks
from flightdeck.llm.line_dedup import drop_repeated_lines
from flightdeck.llm.similarity_join import (
    Band,
    SharedEntries,
    band_starts,
    fine_sketch,
    index_entries,
    least_differences,
    near_duplicate_groups,
    plan_bands,
)
from tests.llm.helpers import ODD_TEXTS, documents, sentences


def groups(texts: list, percent: int, k: int) -> list[tuple[int, int, int]]:
    """What near_duplicate_groups returns, from comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    name = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if n == old else n for n in name]
    return [(i, len(s), name[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize(("percent", "words"), [(90, 3), (80, 5)])
def test_groups_equal_all_pairs(spark, percent, words):
    r, texts = random.Random(4), []
    for text in sentences(3, 12, 60) + sentences(4, 12, 14):  # chains of copies, each with one more change
        for _ in range(8):
            texts.append(text)
            w = text.split()
            w[r.randrange(len(w))] = f"new{r.random()}"
            text = " ".join(w)
    texts += ODD_TEXTS
    found = sorted(tuple(x) for x in near_duplicate_groups(documents(spark, texts), percent, words).collect())
    assert found == groups(texts, percent, words)


def test_no_documents_have_no_groups(spark):
    assert near_duplicate_groups(documents(spark, ["x"]).where("false")).count() == 0


def test_more_sets_in_a_band_lead_to_larger_parts():
    starts = band_starts(400)
    few, many = plan_bands({starts[-3]: 10}, 90), plan_bands({starts[-3]: 10**15}, 90)
    band = next(i for i, b in enumerate(few) if b.low == starts[-3])
    assert isinstance(few[band], Band) and many[band].parts < few[band].parts
    assert all(b.parts + b.deep > 2 * (b.high - 1) * 10 // 190 for b in many[: band + 1] if b.parts)  # more than can differ


def test_shared_entries_of_a_stream_are_all_found():
    r = np.random.default_rng(6)
    keys = np.where(r.random(4000) < 0.3, 7, r.integers(-3000, 3000, 4000))  # one key holds a third of the entries
    ids = r.integers(0, 50, 4000)
    known, found = SharedEntries(), set()
    for part in np.split(np.arange(4000), [0, 1, 40, 1500, 1501, 3000]):
        found |= set(known.add(keys[part], ids[part]).itertuples(index=False, name=None))
    owners = {k: set(ids[keys == k].tolist()) for k in set(keys.tolist())}
    assert found == {(k, i) for k, held in owners.items() if len(held) > 1 for i in held}
    assert len(known.keys) == len(owners)


def test_sketches_never_overstate_how_far_sets_differ():
    r = np.random.default_rng(9)
    for size, other in [(1, 2), (300, 290), (1000, 1100), (5000, 4000)]:
        a = r.integers(0, 2**63, size).astype(np.uint64)
        b = np.concatenate((a[: size // 2], r.integers(0, 2**63, other - size // 2).astype(np.uint64)))
        assert 0 < least_differences(fine_sketch(a), fine_sketch(b)) <= len(np.setxor1d(a, b))
        assert least_differences(fine_sketch(a), fine_sketch(a)) == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_repeated_passages_leave_the_later_document(spark):
    a, b, c, d, e = sentences(7, 5)
    short = ["one", "two", "three"]
    texts = ["\n".join([a, b, c]), "\n".join([d, b, c, "short"]), "\n".join(["short", e]), "\n".join([*short, "x1"]),
             "\n".join(["x2", *short]), "\n".join(["y", a, a]), *ODD_TEXTS]
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert found[0] == (texts[0], 0) and found[2] == (texts[2], 0) and found[3] == (texts[3], 0)
    assert found[1] == (f"{d}\nshort", 2) and found[4] == ("x2", 3) and found[5] == ("y", 2)
    assert all(found[6 + i] == (t, 0) for i, t in enumerate(ODD_TEXTS))


def without_repeats(texts: list[str]) -> list[tuple[str, int]]:
    """What drop_repeated_lines leaves, from comparing every stretch of lines with all earlier ones."""
    seen, left = {}, []
    for number, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for first in range(len(lines)):
            for end in range(first + 1, len(lines) + 1):
                part = tuple(lines[first:end])
                if any(part) and (len(part) >= 3 or sum(map(len, part)) >= 100):
                    source, start = seen.setdefault(part, (number, first))
                    if (source, start) != (number, first):  # lines of the first copy itself stay
                        gone |= set(range(max(first, start + len(part)) if source == number else first, end))
        left.append(("\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)))
    return left


def test_repeats_around_a_frequent_line_equal_all_stretches(spark):
    r = random.Random(5)
    frequent, lines = "licensed to all", [f"line {i} " + "x" * r.choice([3, 50, 95, 120]) for i in range(40)]
    passages = [[r.choice(lines), frequent, r.choice(lines)] for _ in range(12)] + [[r.choice(lines), *[""] * r.randint(1, 6)] for _ in range(6)]
    texts = [frequent, *["\n".join(["k", frequent, "m"])] * 2, *["\n".join(["same"] * n) for n in (6, 3)]]
    assert without_repeats(texts)[3:] == [("same\nsame\nsame", 3), ("", 3)]
    for _ in range(80):
        texts.append("\n".join(sum((r.choice([r.choice(passages), [r.choice(lines)], [f"new {r.random()}"], [frequent], [""]]) for _ in range(7)), [])))
    found = sorted((x.doc_id, x.text, x.n_removed) for x in drop_repeated_lines(documents(spark, texts)).collect())
    assert [x[1:] for x in found] == without_repeats(texts)


def test_tiling_takes_the_longest_pieces_once():
    item, numbers = np.arange(20, dtype=np.uint64), lambda *parts: np.concatenate([np.arange(*p, dtype=np.uint64) for p in parts])
    assert covered_words(item, numbers((0, 20)), 5) == 20
    assert covered_words(item, numbers((12, 20), (50, 60), (0, 12)), 5) == 20
    assert covered_words(item, numbers((0, 4), (50, 60), (4, 8)), 5) == 0
    assert covered_words(item, numbers((0, 7), (0, 7)), 5) == 7


def test_leaks_are_found_in_any_order_and_case(spark):
    item, other, clean = sentences(8, 3, 30)
    w = item.split()
    texts = [f"{clean} {item} {clean}", " ".join([*w[15:], "between", *w[:15]]).upper().replace(" ", "!! "), clean, " ".join(w[:9]), *ODD_TEXTS]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    docs = documents(spark, texts)
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()) == [(0, 1), (1, 1)]
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(2, len(texts)))
    assert find_leaks(docs, benchmark.where("false")).count() == 0


def test_items_with_repeated_or_null_ids_are_all_searched(spark):
    texts = sentences(9, 5, 30)
    large = 2**60 + 1
    benchmark = spark.createDataFrame([(large, texts[0]), (large, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[3])], "item_id long, text string")
    docs = documents(spark, [*texts, f"{texts[0]} {texts[2]}"])
    found = [(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()]
    assert sorted(found, key=str) == [(0, large), (1, large), (2, None), (3, None), (5, large), (5, None)]
    assert [r.doc_id for r in without_leaks(docs, benchmark).collect()] == [4]


def test_texts_with_a_shared_or_null_id_are_linked_by_their_own_words(spark):
    def changed(text: str, places: list[int]) -> str:
        return " ".join(f"new{i}" if i in places else w for i, w in enumerate(text.split()))

    a, b, c = sentences(10, 3, 200)
    rows = [(1, a), (1, b), (2, changed(a, [50])), (3, changed(b, [50])),
            (7, changed(c, [20, 40, 60])), (None, c), (8, changed(c, [100, 120, 140]))]  # 7 and 8 meet only through c
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs, 80, 5).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (7, 7), (None, 7), (8, 7)}


def test_a_passage_that_half_of_all_documents_share_links_nothing_else(spark):
    passage, *texts = sentences(12, 161, 70)
    texts = [f"{t} {passage}" if i % 2 else t for i, t in enumerate(texts)]
    texts += [t.replace(t.split()[5], "new", 1) for t in texts[:12]] + [passage, f"new {passage}"]
    found = sorted(tuple(x) for x in near_duplicate_groups(documents(spark, texts), 80, 5).collect())
    assert found == groups(texts, 80, 5)


def test_pairs_left_to_compare_come_once_from_rows_of_fixed_width(spark, monkeypatch):
    written = []
    monkeypatch.setattr(similarity_join, "settled", lambda df, job: written.append(settled(df, job)) or written[-1])
    met = spark.createDataFrame([(key, 10 * (key % 3 > 0) + s) for key in range(300) for s in (1, 2, 3 + key % 7)], "key long, set_id long")
    facts = spark.createDataFrame([(s, 100, 0, 0, 0, 0) for s in range(30)], ["set_id", "n_shingles", *similarity_join.SKETCH])
    components = spark.createDataFrame([(1, 1), (2, 1)], "node long, component long")
    found = [tuple(r) for r in similarity_join._unsettled_pairs(met, facts, components, 80).collect()]
    held = {}
    for r in met.collect():
        held.setdefault(r.key, set()).add(r.set_id)
    apart = {(a, b) for sets in held.values() for a in sets for b in sets if a < b and (a, b) != (1, 2)}
    assert len(found) == len(set(found)) and set(found) == apart
    assert written and not any(kind.startswith("array") for df in written for _, kind in df.dtypes)


def test_versions_that_differ_too_much_are_not_all_paired(spark, monkeypatch):
    written, text, texts = [], sentences(14, 1, 1000)[0].split(), []
    monkeypatch.setattr(similarity_join, "settled", lambda df, job: written.append(settled(df, job)) or written[-1])
    for i in range(120):  # each has 24 words of its own, so that no two are similar enough
        own = {40 * k + (7 * i + 11 * k) % 35: f"new{i}x{k}" for k in range(24)}
        texts.append(" ".join(own.get(place, word) for place, word in enumerate(text)))
    found = near_duplicate_groups(documents(spark, texts), 80, 5).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == 120
    assert max(df.count() for df in written if df.columns == ["a", "b"]) < similarity_join.FEW_SETS * len(texts)  # of 7,140 pairs


def test_own_shingles_are_those_of_one_set_alone():
    shingles, ids = np.array([5, 3, 5, 9, 9, -2, 7]), np.array([1, 1, 2, 3, 3, 3, 2])
    assert similarity_join.own_shingles(shingles, ids).to_numpy().tolist() == [[1, 1], [2, 1], [3, 2]]


def test_sets_that_share_only_common_shingles_do_not_meet():
    r = np.random.default_rng(13)
    common = np.sort(r.integers(0, 2**63, 30).astype(np.uint64))
    sets = [np.unique(np.concatenate((common, r.integers(0, 2**63, 275).astype(np.uint64)))) for _ in range(100)]
    bands = plan_bands({max(s for s in band_starts(400) if s <= 305): 100}, 80)
    met = lambda known: sum(np.unique(np.concatenate([np.unique(index_entries(s, bands, 80, known)) for s in sets]), return_counts=True)[1] > 1)
    assert met(common) == 0 < met(common[:0])
