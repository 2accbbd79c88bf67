"""Removal of passages of whole lines that an earlier document, or the same one, already holds.

A passage is a stretch of lines, not all blank, that holds ``window_lines`` lines or ``window_chars``
characters, so that one long line is a passage by itself and a lone short line is none. Each can be
put together from windows: passages that two shorter ones do not cover.

Lines are hashed, and winnowing picks the one with the smallest hash from every window. Equal
windows pick the same line, so only windows whose picked line is picked elsewhere too can repeat.
Of these, the hash of all lines together is compared, and every place of a window but the earliest
is removed. Lines that a later place shares with the earliest one, where a passage overlaps itself,
stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import read_table, settled

#: A line's place: the document (id and hash of its text) and the line number from 0.
DOCUMENT = ["doc_id", "text_hash"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _windows(hashed: DataFrame, window_lines: int, window_chars: int) -> DataFrame:
    """(doc_id, text_hash, first_line, last_line, hash, picked) of every window; ``picked`` has a line's hash and number."""
    ahead = [f"ahead_{k}" for k in range(window_lines)]
    rows = hashed.select("*", *[F.slice("lines", k + 1, F.size("lines")).alias(name) for k, name in enumerate(ahead)])
    rows = rows.select(*DOCUMENT, F.posexplode(F.arrays_zip(*ahead)).alias("first_line", "line"))
    lines = [F.col("line")[name] for name in ahead]

    def filled(some: list[Column]) -> Column:
        """Whether these lines are a passage; null if the text ends before them."""
        return sum(line["chars"] for line in some) >= (1 if len(some) == window_lines else window_chars)

    found = []
    for n in range(1, window_lines + 1):
        covered = filled(lines[: n - 1]) & filled(lines[1:n]) if n > 1 else F.lit(False)
        texts = [F.when(line["chars"] > 0, F.struct(line["hash"], (F.col("first_line") + k).alias("at"))) for k, line in enumerate(lines[:n])]
        found.append(F.when(filled(lines[:n]) & ~covered, F.struct(
            (F.col("first_line") + n - 1).alias("last_line"), F.xxhash64(*[line["hash"] for line in lines[:n]]).alias("hash"),
            F.array_min(F.array(*texts)).alias("picked"),
        )))
    windows = rows.select(*DOCUMENT, "first_line", F.explode(F.array(*found)).alias("window")).where("window is not null")
    return windows.select(*DOCUMENT, "first_line", "window.*").unionByName(_blank_windows(hashed, window_lines))


def _blank_windows(hashed: DataFrame, window_lines: int) -> DataFrame:
    """Windows of a line with text and ``window_lines`` or more blank lines right before or after it."""
    texts = F.filter(F.transform("lines", lambda line, i: F.struct(line["chars"], line["hash"], i.alias("at"))), lambda line: line["chars"] > 0)
    none = F.struct(F.lit(0).alias("chars"), F.lit(None).cast("long").alias("hash"), F.lit(-1).alias("at"))
    texts = hashed.select(*DOCUMENT, F.size("lines").alias("n_lines"), texts.alias("texts")).where(F.size("texts") > 0)
    gaps = texts.where(F.col("n_lines") - F.size("texts") >= window_lines).select(*DOCUMENT, F.explode(F.arrays_zip(
        F.concat(F.array(none), "texts").alias("before"),
        F.concat("texts", F.array(none.withField("at", F.col("n_lines")))).alias("after"),
    )).alias("gap")).select(*DOCUMENT, "gap.*")
    blank = F.col("after.at") - F.col("before.at") - 1
    gaps = gaps.where(blank >= window_lines).select("*", F.explode(F.sequence(F.lit(window_lines), blank)).alias("n"))
    sides = []
    for side, first in (("before", F.col("before.at")), ("after", F.col("after.at") - F.col("n"))):
        line = F.col(side)
        sides.append(gaps.where(line["hash"].isNotNull()).select(
            *DOCUMENT, first.alias("first_line"), (first + F.col("n")).alias("last_line"),
            F.xxhash64(line["hash"], F.lit(side), "n").alias("hash"), F.struct(line["hash"], line["at"]).alias("picked"),
        ))
    return sides[0].unionByName(sides[1])


def repeated_runs(docs: DataFrame, window_lines: int = 3, window_chars: int = 100) -> DataFrame:
    """(doc_id, text_hash, first_line, last_line) of every window that an earlier place holds too.

    Places are ordered by doc_id, then line number. Windows of one document can overlap; one that
    overlaps its own earliest place starts after that.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hashed = docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        F.transform(_lines(text), lambda line: F.struct(F.xxhash64(F.btrim(line)).alias("hash"), F.length(F.btrim(line)).alias("chars"))).alias("lines"),
    )
    hashed = settled(hashed.where("doc_id is not null"), "line_dedup").dropDuplicates(DOCUMENT)
    windows = _windows(hashed, window_lines, window_chars)
    place = F.xxhash64(*DOCUMENT, "picked.at")
    picked = windows.groupBy(F.col("picked.hash").alias("line")).agg(F.min(place).alias("one"), F.max(place).alias("other"))
    windows = windows.select(*DOCUMENT, "first_line", "last_line", "hash", F.col("picked.hash").alias("line"))
    shared = settled(windows.join(picked.where("one <> other"), "line", "left_semi").drop("line"), "line_dedup/shared")
    earliest = shared.groupBy("hash").agg(F.min(F.struct(*DOCUMENT, "first_line")).alias("source"), F.count(F.lit(1)).alias("places"))
    later = shared.join(earliest.where("places > 1"), "hash").where(F.struct(*DOCUMENT, "first_line") != F.col("source"))
    same = (F.col("source.doc_id") == F.col("doc_id")) & (F.col("source.text_hash") == F.col("text_hash"))
    after_source = F.col("source.first_line") + F.col("last_line") - F.col("first_line") + 1
    start = F.when(same, F.greatest("first_line", after_source)).otherwise(F.col("first_line"))
    return later.select(*DOCUMENT, start.alias("first_line"), "last_line")


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3, window_chars: int = 100) -> DataFrame:
    """(doc_id, text, n_removed): every document without the lines of ``repeated_runs``.

    Texts without such lines stay as they are, null stays null, and a text that repeats others from
    start to end becomes empty. Rows that share id and text are one document and get the same
    result; rows with a null id are returned unchanged. Each row of ``docs`` gives one row.
    """
    runs = repeated_runs(docs, window_lines, window_chars)
    gone = runs.groupBy(*DOCUMENT).agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("first_line", "last_line")))).alias("gone")
    )
    rows = docs.select("doc_id", "text", F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_hash"))
    lines = _lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    cleaned = rows.join(gone, DOCUMENT, "left").withColumn("lines", lines).withColumn("kept", kept)
    return cleaned.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.when(F.col("gone").isNull(), F.lit(0)).otherwise(F.size("gone")).cast("long").alias("n_removed"),
    )


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that an earlier place already holds: (doc_id, text, n_removed)."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
