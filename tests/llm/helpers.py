"""Small tables of documents, with the odd rows that every operator must take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, shard string, text_hash int"

#: Null, empty and blank texts, one without letters, one very long, and exact copies.
ODD_TEXTS = [None, "", " \t\n ", "12 34", "word " * 30_000, "the same text twice", "the same text twice"]


def documents(spark: SparkSession, texts: list, first: int = 0) -> DataFrame:
    """Texts numbered from ``first``, with null and repeated other values and two columns named like results."""
    rows = [(first + i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentences(seed: int, n: int, words: int = 40) -> list[str]:
    """Made-up texts of random words, different for every seed."""
    import random

    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefghijklmnoprstuvw") for _ in range(r.randint(2, 8)))
    return [" ".join(word() for _ in range(words)) for _ in range(n)]
