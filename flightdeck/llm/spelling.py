"""Groups of spelling variants: words of a corpus that differ in one character.

Words are compared through their bigrams, ordered by how few words have them. One changed character
spoils at most one of two bigrams that do not overlap. So each word names two such bigrams of its
rarest ones, its pivots, and of two near words at least one finds a pivot of its own among the rarest
bigrams of the other (its prefix).

A pivot that survives also limits where it can stand: if the change is behind it, both words begin alike up
to its end, and if the change is before it, they end alike from its beginning on. The index therefore
holds each bigram together with the part of the word on its side. Only words that share such a part meet,
and all that meet are compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import read_table, settled

#: Length of the bigrams, and how many of the rarest are enough to hold two that do not overlap.
GRAM, PREFIX = 2, 3

#: One run in so many loses a character, so that a clean corpus has misspellings to find.
NOISE = 97

#: Different words that a task counts before it passes them on.
MAX_COUNTED = 500_000


def noisy_words(doc_id: str, text: str | None, min_length: int, noise: int) -> list[str]:
    """The words of ``text`` with ``min_length`` characters or more, repeats kept.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z become lower case. With ``noise``, a word
    loses one character if the CRC-32 of ``<doc_id>:<word>`` is divisible by it.
    """
    # One byte for each character; those outside Latin-1 become a question mark, which no word has.
    data = (text or "").encode("latin-1", "replace").lower()
    found, head = [], crc32(f"{doc_id}:".encode())
    for raw, n in Counter(re.findall(rb"[a-z\xC0-\xFF]{%d,}" % min_length, data)).items():
        word = raw.decode("latin-1")
        h = crc32(raw if raw.isascii() else word.encode(), head)
        if noise and h % noise == 0:
            cut = h % len(word)
            word = word[:cut] + word[cut + 1 :]
        if len(word) >= min_length:
            found += [word] * n
    return found


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3, noise: int = 0) -> DataFrame:
    """(word, n) of the words in all of ``docs`` with ``min_length`` characters and ``min_count`` occurrences.

    Null and empty texts have no words; a null doc_id counts as empty text. Repeated rows count again.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        rows = lambda: pd.DataFrame({"word": list(total), "n": list(total.values())})
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                total.update(noisy_words(doc_id, text, min_length, noise))
                if len(total) > MAX_COUNTED:
                    yield rows()
                    total.clear()
        if total:
            yield rows()

    texts = docs.select(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).alias("doc_id"), docs["text"])
    counted = texts.mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def pivots(ranks: list[int], chosen: list[int]) -> tuple[int, int]:
    """The two places of ``chosen`` (ascending) whose bigrams do not overlap and are rarest together.

    ``ranks`` holds the rarity of the bigram at each place, 0 for the rarest. The best single bigram up
    to each place is carried along, so that every place is looked at once.
    """
    best, single, waiting = None, None, []
    for place in chosen:
        waiting.append(place)
        while waiting and waiting[0] <= place - GRAM:
            before = waiting.pop(0)
            single = before if single is None or ranks[before] < ranks[single] else single
        if single is not None and (best is None or ranks[single] + ranks[place] < ranks[best[0]] + ranks[best[1]]):
            best = single, place
    return best


def letter_parities(word: str) -> int:
    """A bit for each letter modulo 64, set if the word has it an odd number of times. One change flips two at most."""
    bits = 0
    for char in word:
        bits ^= 1 << (ord(char) & 63)
    return bits - (1 << 64) if bits >> 63 else bits


def index_rows(word: str, rank: dict[str, int]) -> tuple[int, list[str], list[str]]:
    """The rarity of the last prefix bigram of ``word``, the keys it looks for, and those it is found under.

    A key is a length and all of a word up to the end of a bigram, or from its beginning on. A change lies
    behind the first pivot, or else before the second one, so two parts are looked for. Partners can be one
    character shorter or longer.
    """
    ranks = [rank[word[i : i + GRAM]] for i in range(len(word) - GRAM + 1)]
    last = sorted(ranks)[PREFIX - 1]
    prefix = [i for i, r in enumerate(ranks) if r <= last]  # a repeated bigram counts at all its places
    first, second = pivots(ranks, prefix)
    head, tail = (lambda i: "<" + word[: i + GRAM]), (lambda i: ">" + word[i:])
    wanted = [f"{n}{part}" for n in range(len(word) - 1, len(word) + 2) for part in (head(first), tail(second))]
    return last, wanted, [f"{len(word)}{side(i)}" for i in prefix for side in (head, tail)]


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for all words of ``words`` (word, n) that one insertion, deletion or replacement parts.

    Each pair comes in both directions. Words need four characters or more.
    """
    places = F.sequence(F.lit(1), F.length("word") - (GRAM - 1))
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, GRAM))).alias("gram"))
    # At most 90 * 90 rows, as words have 90 different characters.
    counts = {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}
    rank = words.sparkSession.sparkContext.broadcast(
        {g: i for i, g in enumerate(sorted(counts, key=lambda g: (counts[g], g)))})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                last, wanted, found = index_rows(word, rank.value)
                facts = word, n, last, letter_parities(word)
                rows += [(k, True, *facts) for k in wanted] + [(k, False, *facts) for k in found]
            yield pd.DataFrame(rows, columns=["key", "looking", "word", "n", "last", "letters"])

    schema = "key string, looking boolean, word string, n long, last int, letters long"
    entries = settled(words.mapInPandas(index, schema), "spelling")
    a, b = entries.where("looking").alias("a"), entries.where("not looking").alias("b")
    close = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.last") <= F.col("b.last"))  # else the other word finds this one
        & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2)
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    met = a.join(b, close).select(
        F.explode(F.array(*[
            F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("other"), F.col(f"{y}.n").alias("other_n"))
            for x, y in ("ab", "ba")
        ])).alias("pair"))
    return met.select("pair.*").distinct()


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n; words are unique).

    A word's form is its most frequent near word, the smallest in code-point order of several, if it is
    at least ``ratio`` (above 1) times as frequent as the word; else it is null. ``root`` is the word
    that forms lead to in the end, the word itself if it has none. ``n_near`` counts all near words.
    """
    words = settled(words.select("word", "n"), "spelling")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best"))
    frequent = -F.col("best.minus_n") >= ratio * F.col("n")
    forms = settled(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.minus_n")).alias("form_n"),
    ), "spelling")
    # Each round doubles how far a word looks ahead; frequencies rise on the way, so it ends.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = settled(roots.join(ahead, "root", "left"), "spelling")
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where("next is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among all words of ``documents``, of which some lose a character first."""
    return spelling_variants(word_counts(read_table(spark, data_dir, "documents"), noise=NOISE))
