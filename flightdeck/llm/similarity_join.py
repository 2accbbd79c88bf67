"""Exact groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets with a similarity of at least the threshold differ in a bounded number of shingles. Every
shingle belongs by its hash to one of several parts of the universe, so the differences are spread
over the parts, and by the pigeonhole principle some part holds few of them. Each set is indexed
by its subset in every part and, in some parts, also by that subset less any one shingle:

* With ``parts`` parts, of which ``deep`` also have the subsets less one shingle, two sets that
  differ in fewer than ``parts + deep`` shingles always meet in an index entry.
* Unrelated sets also agree on parts that hold nothing of either, or only shingles of a passage that
  very many texts share. A set with more parts that hold rare shingles than differences could spoil
  must agree on one of these, so it has no entries without a rare shingle. Failing that, the same goes
  for parts that hold any shingle. Which shingles are common is the same for all sets. It only decides
  how many unrelated sets meet, never which links are found.
* Sets are banded by size, and each band has its own numbers. They are chosen by cost: index
  entries per set against the unrelated sets that would meet by chance, from the number of sets
  that the band really holds.

Equal sets count as one. Index entries travel as packed arrays, and only those that several sets
have become rows. Sets that meet are compared exactly, first with the most typical set of their
entries: the one with the fewest shingles that no other set has. Those that then still lie in
different components are compared with every set that they met outside their own, except where they
have too many shingles to themselves to resemble any set of the entry. So no link is lost, while a
large group of near copies costs a few comparisons per member. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import broadcast_if_small, read_table, settled
from flightdeck.llm.components import connected_components
from flightdeck.llm.shingles import hash_runs, hash_words, mixed

#: 1 for the bytes of words, 0 for space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BYTES = bytes(0 if b in b" \t\n\x0b\x0c\r" else 1 for b in range(256))

#: How much larger a size band's upper end is than its lower one.
BAND_RATIO = 1.4

#: A shingle is common if this share of the texts of some batch has it, and at least so many of them.
COMMON_SHARE, COMMON_TEXTS = 0.005, 4

#: Common shingles that are told from rare ones, at most; the most frequent are taken.
MAX_COMMON = 200_000

#: Share of its shingles that a set can have in common passages and still be indexed by rare ones alone.
COMMON_PART = 0.1

#: Assumed chance that an unrelated set agrees with a given set on one shingle.
CHANCE = 0.02

#: Rows of (document, set) keys up to which they are broadcast to pick texts for comparison.
BROADCAST_KEYS = 1_000_000

#: Index entries that one task looks through, about. A task keeps 17 bytes for each.
SLICE_ENTRIES = 1_000_000

#: Index entries that a task packs at once, about.
PACKED_ENTRIES = 500_000

#: Entries that a task gathers at least before it looks for shared keys among them.
MERGE_ENTRIES = 250_000

#: Sets of an index entry up to which all are paired without a look at the shingles that each has to itself.
FEW_SETS = 16

SKETCH = [f"sketch{k}" for k in range(4)]


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` to ``high - 1`` shingles, and how they are indexed."""

    low: int
    high: int
    parts: int
    deep: int


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the word runs of ``text``, with A-Z in lower case."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    runs = np.sort(hash_runs(hash_words(data, WORD_BYTES), words))
    return runs[np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1])))] if len(runs) else runs


def most_differences(high: int, percent: int) -> int:
    """In how many shingles two sets of fewer than ``high`` can differ and still be similar enough."""
    return 2 * (high - 1) * (100 - percent) // (100 + percent)


def _layouts(need: int, low: int) -> list[tuple[int, int]]:
    """Numbers of parts, and of those with subsets less one shingle, that suit a set of ``low`` shingles.

    Nearly always ``need`` entries or more then hold a rare shingle, or as often as can be. Large sets have small parts alone.
    """
    found, best, surest = [], -math.inf, (need, 0)
    for parts in range((need + 1) // 2, 4 * need + 8):
        held = (1 - COMMON_PART) * low / parts  # rare shingles of a part
        for deep in range(max(0, need - parts), parts + 1 if need <= 100 else 1):
            bare = parts * math.exp(-held) + deep * math.exp(-held) * (1 + held)
            spare = (parts + deep - bare - need) / math.sqrt(bare)
            if spare >= 5:
                found.append((parts, deep))
                break
            if spare > best:
                best, surest = spare, (parts, deep)
    return found or [surest]


def plan_bands(sizes: dict[int, int], percent: int) -> list[Band]:
    """Bands up to the largest size; ``sizes`` maps a lower end (see ``band_starts``) to its number of sets."""
    bands = []
    starts = band_starts(max(sizes, default=0))
    for low, high in zip(starts, starts[1:]):
        need = most_differences(high, percent) + 1
        if need == 1:  # only equal sets are similar
            bands.append(Band(low, high, 0, 0))
            continue
        cost = lambda parts, deep: parts + deep * low / parts + sizes.get(low, 0) * parts * CHANCE ** (low / parts)
        # Somewhat smaller sets are indexed here too, as they can have partners in this band.
        parts, deep = min(_layouts(need, low * percent // 100), key=lambda layout: cost(*layout))
        bands.append(Band(low, high, parts, deep))
    return bands


def band_starts(largest: int) -> list[int]:
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, math.ceil(starts[-1] * BAND_RATIO)))
    return [*starts, max(starts[-1] + 1, math.ceil(starts[-1] * BAND_RATIO))]


def index_entries(shingles: np.ndarray, bands: list[Band], percent: int, common: np.ndarray) -> np.ndarray:
    """The keys under which a set is indexed: in its own band, and in the next if a partner can lie there.

    ``common`` holds the sorted common shingles.
    """
    n, keys = len(shingles), []
    rare = common[np.searchsorted(common, shingles) % len(common)] != shingles if len(common) else np.ones(n, bool)
    for number, band in enumerate(bands):
        if not band.parts or not (band.low <= n < band.high or n < band.low <= n * 100 // percent):
            continue
        spread = mixed(shingles)
        part = ((shingles >> np.uint64(32)) * np.uint64(band.parts) >> np.uint64(32)).astype(np.int64)
        salt = mixed(np.arange(band.parts, dtype=np.uint64) + np.uint64((number + 1) << 40))
        sums = np.zeros(band.parts, np.uint64)
        np.add.at(sums, part, spread)
        sums += salt
        inside = part < band.deep
        whole, less = mixed(sums), mixed(sums[part[inside]] - spread[inside])
        for counted in (rare, np.ones(n, bool)):
            held = np.bincount(part[counted], minlength=band.parts)
            # As many differences as it takes to spoil every entry that holds a rare shingle, or else any shingle.
            if np.count_nonzero(held) + np.count_nonzero(held[: band.deep] > 1) > most_differences(band.high, percent):
                whole, less = whole[held > 0], less[held[part[inside]] > counted[inside]]
                break
        keys += [whole, less]
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def parities(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Whether the number of shingles is odd, for each hash value modulo ``bits`` (a power of two)."""
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8))


def fine_sketch(shingles: np.ndarray) -> bytes:
    """Parities with two to four bits for every shingle, so that they tell sets of any size apart."""
    return parities(shingles, 1 << max(8, (2 * len(shingles)).bit_length())).tobytes()


def least_differences(a: bytes, b: bytes) -> int:
    """In how many shingles two sets differ at least, from their fine sketches."""
    if len(a) < len(b):
        a, b = b, a
    while len(a) > len(b):  # parities modulo half as many bits
        half = len(a) // 2
        a = (int.from_bytes(a[:half]) ^ int.from_bytes(a[half:])).to_bytes(half)
    return (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()


def set_name(shingles: np.ndarray) -> int:
    """The id of a set, the same wherever the set is found."""
    return int(mixed(np.sum(mixed(shingles), dtype=np.uint64).reshape(1) + np.uint64(len(shingles))).view(np.int64)[0])


def _sets(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, words)
                name = set_name(s)
                rows.append((doc, len(s), name, fine_sketch(s), *parities(s, 256).view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "fine", *SKETCH])

    return run


def _frequent(words: int):
    """The shingles that many texts of one batch have, with the number of these texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles = np.concatenate([np.empty(0, np.uint64), *(shingle_set(t, words) for t in batch["text"])])
            shingles.sort()
            further = math.ceil(max(COMMON_TEXTS, COMMON_SHARE * len(batch))) - 1
            often = np.unique(shingles[further:][shingles[further:] == shingles[: max(0, len(shingles) - further)]])
            texts = np.searchsorted(shingles, often, "right") - np.searchsorted(shingles, often)
            yield pd.DataFrame({"shingle": often.view(np.int64), "texts": texts})

    return run


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of up to MAX_COMMON shingles that many texts share."""
    counts = docs.select("text").mapInPandas(_frequent(words), "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    found = counts.orderBy(F.desc("texts"), "shingle").select("shingle").limit(MAX_COMMON).toPandas()
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def _packed(keys: np.ndarray, ids: np.ndarray, slices: int) -> pd.DataFrame:
    """``keys`` (unsigned) and the set ids beside them as two arrays for each slice of the key space."""
    part = ((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    present, starts = np.unique(part[order], return_index=True)
    pack = lambda values: [v.tobytes() for v in np.split(values[order], starts[1:])]
    return pd.DataFrame({"slice": present, "keys": pack(keys.view(np.int64)), "ids": pack(ids)})


def _packed_entries(words: int, percent: int, bands: list[Band], slices: int, common: Broadcast):
    """Index entries as two arrays (keys, set ids) for each slice of the key space and batch of texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, ids, done, waiting = [], [], set(), 0
            for text in batch["text"]:
                s = shingle_set(text, words)
                name = set_name(s)
                if name not in done:
                    done.add(name)
                    keys.append(index_entries(s, bands, percent, common.value))
                    ids.append(np.full(len(keys[-1]), name, np.int64))
                    waiting += len(keys[-1])
                if waiting > PACKED_ENTRIES:
                    yield _packed(np.concatenate(keys), np.concatenate(ids), slices)
                    keys, ids, waiting = [], [], 0
            if waiting:
                yield _packed(np.concatenate(keys), np.concatenate(ids), slices)

    return run


class SharedEntries:
    """Finds the index entries of keys that several sets have, in a stream of entries.

    Only one set of each key is kept, so a key that very many sets have takes no more memory than
    any other.
    """

    def __init__(self):
        self.keys, self.owners, self.told = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def add(self, keys: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
        """(key, set_id) of the entries now known to be shared and not returned before.

        An entry that comes again in a later call may be returned again.
        """
        keys, ids = np.concatenate((self.keys, keys)), np.concatenate((self.owners, ids))
        order = np.argsort(keys, kind="stable")  # known keys stay ahead of new entries
        keys, ids = keys[order], ids[order]
        first = np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))
        starts, run = np.flatnonzero(first), np.cumsum(first) - 1
        other = ids != ids[starts][run]
        shared = np.zeros(len(starts), bool)
        shared[run[other]] = True
        told = np.concatenate((self.told, np.zeros(len(order) - len(self.told), bool)))[order][starts]
        self.keys, self.owners, self.told = keys[starts], ids[starts], told | shared
        news = shared & ~told
        return pd.DataFrame({
            "key": np.concatenate((self.keys[news], keys[other])),
            "set_id": np.concatenate((self.owners[news], ids[other])),
        }).drop_duplicates()


def _shared_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known, keys, ids, waiting = SharedEntries(), [], [], 0
    for batch in batches:
        for k, i in zip(batch["keys"], batch["ids"]):
            keys.append(np.frombuffer(k, np.int64))
            ids.append(np.frombuffer(i, np.int64))
            waiting += len(keys[-1])
            if waiting > max(MERGE_ENTRIES, len(known.keys) // 2):  # few merges, also of many entries
                yield known.add(np.concatenate(keys), np.concatenate(ids))
                keys, ids, waiting = [], [], 0
    if keys:
        yield known.add(np.concatenate(keys), np.concatenate(ids))


def _contents(words: int):
    """The set of each text with its id; a text whose set is not the wanted one, if one is named, is left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            names = pd.Series([set_name(s) for s in sets], dtype="int64")
            found = pd.DataFrame({"set_id": names, "shingles": [s.tobytes() for s in sets]})
            yield found[(names == batch["wanted"]) if "wanted" in batch else names.notna()]

    return run


def _packed_shingles(slices: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.frombuffer(s, np.uint64) for s in batch["shingles"]]
            if sets:
                yield _packed(np.concatenate(sets), np.repeat(batch["set_id"].to_numpy(np.int64), [len(s) for s in sets]), slices)

    return run


def own_shingles(shingles: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    """(set_id, own): how many of ``shingles`` a set has that no other has; ``ids`` are their sets."""
    order = np.lexsort((ids, shingles))
    shingles, ids = shingles[order], ids[order]
    edges = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1], [True])))
    first, last = ids[edges[:-1]], ids[edges[1:] - 1]
    owners, own = np.unique(first[first == last], return_counts=True)
    return pd.DataFrame({"set_id": owners, "own": own})


def _own_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = [(np.frombuffer(k, np.int64), np.frombuffer(i, np.int64)) for batch in batches for k, i in zip(batch["keys"], batch["ids"])]
    if parts:
        yield own_shingles(*map(np.concatenate, zip(*parts)))


def _similar(percent: int):
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(a, b):
            both = np.sort(np.concatenate((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            found.append(100 * shared >= percent * (len(both) - shared))
        return pd.Series(found, dtype=bool)

    return similar


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """False only for pairs whose sizes or sketches rule out the threshold.

    A sketch holds the parity of the number of shingles per hash value modulo 256, so two sets
    differ in at least as many shingles as their sketches differ in bits.
    """
    size = lambda side: F.col(f"{side}.n_shingles")
    bits = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH), F.lit(0))
    return (
        (100 * F.least(size(a), size(b)) >= percent * F.greatest(size(a), size(b)))
        & (bits * (100 + percent) <= (size(a) + size(b)) * (100 - percent))
    )


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b: set ids) without those whose fine sketches rule out the threshold."""

    @F.pandas_udf("int")
    def differences(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([least_differences(x, y) for x, y in zip(a, b)], dtype="int32")

    side = lambda end: sets.select(F.col("set_id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("fine").alias(f"fine_{end}"))
    known = pairs.join(side("a"), "a").join(side("b"), "b")
    enough = differences("fine_a", "fine_b") * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    return known.where(enough).select("a", "b")


def _shingles_of(wanted: DataFrame, docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """(set_id, shingles) of the ``wanted`` sets (set_id); repeated where rows of ``docs`` are."""
    keys = settled(sets.select("set_id", F.col("first_doc").alias("doc_id")).join(wanted, "set_id"), "similarity")
    schema = "set_id long, shingles binary"
    texts = docs.select("doc_id", "text").join(broadcast_if_small(keys, BROADCAST_KEYS), "doc_id")
    contents = texts.select(F.col("set_id").alias("wanted"), "text").mapInPandas(_contents(words), schema)
    unnamed = keys.where("doc_id is null").select("set_id")
    if not unnamed.isEmpty():  # only rows without an id hold these sets
        others = docs.where("doc_id is null").select("text").mapInPandas(_contents(words), schema)
        contents = contents.union(others.join(unnamed, "set_id", "left_semi"))
    return contents


def _typicality(entries: DataFrame, docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """(set_id, n_shingles, own) of the sets in entries of more than FEW_SETS.

    ``own`` counts the shingles that no other of these sets has.
    """
    crowded = entries.groupBy("key").count().where(F.col("count") > FEW_SETS).select("key")
    members = settled(sets.join(entries.join(crowded, "key").select("set_id").distinct(), "set_id").select("set_id", "n_shingles"), "similarity")
    slices = max(8, math.ceil((members.agg(F.sum("n_shingles")).first()[0] or 0) / SLICE_ENTRIES))
    packed = _shingles_of(members.select("set_id"), docs, sets, words).mapInPandas(
        _packed_shingles(slices), "slice int, keys binary, ids binary")
    own = packed.repartitionById(slices, F.col("slice")).mapInPandas(_own_shingles, "set_id long, own long")
    counted = members.join(own.groupBy("set_id").agg(F.sum("own").alias("own")), "set_id", "left")
    return settled(counted.select("set_id", "n_shingles", F.coalesce("own", F.lit(0)).alias("own")), "similarity")


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: set ids) whose sets are similar enough."""
    pairs = settled(pairs, "similarity")
    ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    contents = settled(_shingles_of(ends, docs, sets, words), "similarity").dropDuplicates(["set_id"])
    side = lambda end: contents.select(F.col("set_id").alias(end), F.col("shingles").alias(f"shingles_{end}"))
    compared = pairs.join(side("a"), "a").join(side("b"), "b")
    return settled(compared.where(_similar(percent)("shingles_a", "shingles_b")).select("a", "b"), "similarity")


def near_duplicate_groups(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents are linked when 100 * shared >= ``percent`` * united shingles of ``words`` words; a
    shorter text is one shingle. ``component_id`` is the smallest doc_id that links lead to. Texts
    without words, also null, have no shingles and are linked with nothing. Rows that repeat a
    doc_id count as documents of that name.
    """
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, set_id long, fine binary, " + ", ".join(f"{s} long" for s in SKETCH)
    members = settled(docs.mapInPandas(_sets(words), schema), "similarity")
    sets = settled(
        members.where("n_shingles > 0").groupBy("set_id", "n_shingles", "fine", *SKETCH).agg(F.min("doc_id").alias("first_doc")),
        "similarity",
    )
    largest = sets.agg(F.max("n_shingles")).first()[0] or 0
    starts = F.array(*[F.lit(s) for s in band_starts(largest)])
    low = F.array_max(F.filter(starts, lambda s: s <= F.col("n_shingles")))
    counts = {r["low"]: r["count"] for r in sets.groupBy(low.alias("low")).count().collect()}  # a row per band
    bands = plan_bands(counts, percent)
    # A set has an entry for each part of its own band, and maybe of the next.
    expected = sum(counts.get(b.low, 0) * (b.parts + after.parts) for b, after in zip(bands, [*bands[1:], bands[-1]]))
    slices = max(8, math.ceil(expected / SLICE_ENTRIES))
    # Nearly all entries belong to one set alone. They cross the network once, packed, and end there.
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words))
    packed = docs.mapInPandas(_packed_entries(words, percent, bands, slices, common), "slice int, keys binary, ids binary")
    entries = settled(
        packed.repartitionById(slices, F.col("slice")).mapInPandas(_shared_entries, "key long, set_id long"), "similarity"
    )
    met = settled(_with_hubs(entries, _typicality(entries, docs, sets, words), percent), "similarity")
    offers = met.select(F.col("set_id").alias("a"), F.col("hub").alias("b")).where("a <> b").distinct()
    facts = sets.select("set_id", "n_shingles", *SKETCH)
    possible = (
        offers.join(facts.alias("x"), F.col("a") == F.col("x.set_id"))
        .join(facts.alias("y"), F.col("b") == F.col("y.set_id"))
        .where(_may_be_similar("x", "y", percent)).select("a", "b")
    )
    likely = settled(
        _close(possible, sets, percent).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "similarity"
    )
    links = _verified(likely, docs, sets, words, percent)
    # Written first, as the anti-join would else see every repetition of a pair.
    apart = settled(_unsettled_pairs(met.where("open"), facts, connected_components(links), percent), "similarity").join(likely, ["a", "b"], "left_anti")
    rest = _verified(_close(apart, sets, percent), docs, sets, words, percent)
    components = connected_components(links.union(rest))
    named = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    first = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    names = named.join(first, "component").select("set_id", "component_id")
    return members.join(names, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _with_hubs(entries: DataFrame, typical: DataFrame, percent: int) -> DataFrame:
    """``entries`` (key, set_id) with the most typical set of each, ``hub``, and whether the row is ``open``.

    A set can share no more than the shingles that it does not have to itself. Where these are too few
    for even the smallest set of a crowded entry, the set resembles none there, and the row is not open.
    """
    known = entries.join(broadcast_if_small(typical, BROADCAST_KEYS), "set_id", "left")
    by_key = known.groupBy("key").agg(
        F.min(F.struct(F.coalesce("own", F.lit(0)).alias("own"), "set_id"))["set_id"].alias("hub"),
        F.min("n_shingles").alias("least"), F.count(F.lit(1)).alias("n_sets"),
    )
    enough = (100 + percent) * (F.col("n_shingles") - F.col("own")) >= percent * (F.col("n_shingles") + F.col("least"))
    return known.join(by_key, "key").select("key", "set_id", "hub", ((F.col("n_sets") <= FEW_SETS) | enough).alias("open"))


def _unsettled_pairs(met: DataFrame, facts: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share an index entry, lie in different components and may be similar.

    In every entry the sets outside the component of one of its sets are paired with all others. Sets
    that have much in common share many entries: of the entries that hold the same sets, one is
    enough, and pairs that several of those left hold are united before they cross the network.
    """
    named = met.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    rows = named.select("key", "set_id", "component")
    main = rows.groupBy("key").agg(F.min("component").alias("main"), F.max("component").alias("last")).where("main < last")
    # Most entries lie within one component; only the others need what is known of their sets.
    several = settled(rows.join(main.select("key", "main"), "key").distinct(), "similarity")
    held = [F.bit_xor(F.xxhash64(F.lit(seed), "set_id")).alias(f"held{seed}") for seed in (1, 2)]
    contents = several.groupBy("key").agg(F.count(F.lit(1)).alias("n_sets"), *held)
    chosen = contents.groupBy("n_sets", "held1", "held2").agg(F.min("key").alias("key")).select("key")
    mixed_entries = settled(several.join(chosen, "key").join(facts, "set_id"), "similarity")
    x, y = mixed_entries.where("component <> main").alias("x"), mixed_entries.alias("y")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id"))
    pairs = x.join(y, apart & once & _may_be_similar("x", "y", percent))
    return pairs.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents at a similarity of 0.9 on shingles of three words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=90, words=3)
