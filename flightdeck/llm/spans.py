"""What the detectors of personal data and secrets share: spans, characters and samples of text."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Span(NamedTuple):
    """A finding; ``start`` and ``end`` (exclusive) count code points."""

    kind: str
    start: int
    end: int


def written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def digest(spans: list[Span]) -> str:
    return hashlib.sha256(written(spans).encode()).hexdigest()


def overlaps(span: Span, others: list[Span]) -> bool:
    return any(span.start < o.end and o.start < span.end for o in others)


#: Characters with a class of their own; all others are grouped by what they are.
OWN_CLASS = " \n@.-_+()=:/\"'"
N_CLASSES = len(OWN_CLASS) + 8


def _classes() -> np.ndarray:
    table = np.full(65_536, N_CLASSES - 1, np.int64)
    for code in range(128):
        c = chr(code)
        if c in OWN_CLASS:
            table[code] = 1 + OWN_CLASS.index(c)
        else:
            group = 1 if c.isdigit() else 2 if c in "abcdef" else 3 if c.islower() else 4 if c in "ABCDEF" else 5 if c.isupper() else 6
            table[code] = len(OWN_CLASS) + group
    return table


CLASSES = _classes()


def character_classes(text: str) -> np.ndarray:
    """A class from 1 to N_CLASSES - 1 for every code point of ``text``; 0 is left for padding."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return CLASSES[np.minimum(codes, 65_535)]


def snippets(docs: DataFrame, pattern: str, max_rows: int, before: int = 200, length: int = 600) -> list[str]:
    """Text around the first match of ``pattern`` in up to ``max_rows`` documents, chosen by a hash of the id."""
    at = F.regexp_instr(F.col("text"), F.lit(pattern))
    found = docs.where("text is not null").select("doc_id", F.substring("text", F.greatest(at - before, F.lit(1)), F.lit(length)).alias("text"), at.alias("at"))
    rows = found.where("at > 0").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_rows).collect()
    return [r["text"] for r in rows]
