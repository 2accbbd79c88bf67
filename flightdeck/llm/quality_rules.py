"""Quality rules that are learned from labelled documents and run as plain Spark expressions.

Text statistics are computed with built-in functions, one row at a time, so that texts never
cross the network. A decision list is learned from the statistics of a bounded sample of labelled
documents by sequential covering: a rule grows by the threshold that most improves it on two
thirds of the rows, is pruned on the rest, and the rows it covers are set aside before the next
rule grows. The finished list is one ordered conditional expression over the statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import WORD_GAP, labelled_sample, read_table

#: Words in a window of the repetition statistic.
WINDOW = 5

#: Labelled documents that the rules are learned from, at most.
MAX_LABELLED = 4000

#: What the rules may ask about: each is a ratio or length computed from the statistics.
SIGNALS = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "words": "double(n_words)",
}


@dataclass(frozen=True)
class Condition:
    signal: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return row[self.signal] > self.threshold if self.above else row[self.signal] <= self.threshold

    def column(self) -> Column:
        signal = F.expr(SIGNALS[self.signal])
        return signal > F.lit(self.threshold) if self.above else signal <= F.lit(self.threshold)


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_capitals).

    ``n_repeat_words`` counts the words inside any window of five words that the text holds twice
    or more. A null or empty text has only zeros. Each row of ``docs`` gives one row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id",
        F.array_remove(F.split(text, WORD_GAP), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    hashed = split.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    ).drop("words")
    # Two steps of pairing give windows of four words. Only texts that repeat one of those can
    # repeat a window of five, and most texts repeat none.
    pairs = hashed.withColumn("pairs", F.zip_with("hashes", F.slice("hashes", 2, F.greatest("n_words", F.lit(1))), _mixed))
    fours = pairs.withColumn("fours", F.zip_with("pairs", F.slice("pairs", 3, F.greatest("n_words", F.lit(1))), _mixed))
    whole = F.greatest(F.col("n_words") - 3, F.lit(0))  # what follows mixes in the nulls past the end
    repeats = fours.withColumn("fours", F.slice("fours", 1, whole)).withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("fours")) < F.size("fours"),
            F.transform(
                F.slice("fours", 1, F.greatest(F.col("n_words") - 4, F.lit(0))),
                lambda four, i: _mixed(four, F.get("hashes", i + 4)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    return _with_repeated_words(repeats).select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").cast("long").alias("n_lines"),
        "n_capitals",
    )


def _mixed(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """``rows`` with n_repeat_words: the words inside those of their ``windows`` that occur twice or more.

    Windows are sorted by hash, each with its place, so that equal ones come together.
    """
    placed = rows.withColumn("placed", F.expr("sort_array(transform(windows, (w, i) -> struct(w as hash, i as place)))"))
    places = placed.withColumn(
        "places",
        F.expr("""
            sort_array(transform(
                filter(placed, (w, i) -> w.hash = get(placed, i + 1).hash or w.hash = get(placed, i - 1).hash),
                w -> cast(w.place as bigint)))"""),
    )
    return places.withColumn(
        "n_repeat_words",
        F.expr(f"""
            aggregate(
                transform(places, (p, i) -> least({WINDOW}L, coalesce(get(places, i + 1) - p, {WINDOW}L))),
                0L, (total, n) -> total + n)"""),
    )


def _thresholds(rows: list[dict], signal: str, steps: int = 24, gaps: int = 8) -> list[float]:
    """Values between those of ``rows``: ``steps`` at equal ranks and the middles of the widest gaps."""
    values = sorted({r[signal] for r in rows})
    pairs = list(zip(values, values[1:]))
    if len(pairs) > steps + gaps:
        ranks = [pairs[i * len(pairs) // steps] for i in range(steps)]
        pairs = sorted({*ranks, *sorted(pairs, key=lambda p: p[0] - p[1])[:gaps]})
    return [(a + b) / 2 for a, b in pairs]


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gained on the bad rows that stay covered."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _grow(rows: list[dict]) -> list[Condition]:
    rule: list[Condition] = []
    while len(rule) < 4:
        bad = sum(r["bad"] for r in rows)
        if not bad or bad == len(rows):
            break
        best, best_gain = None, 1e-9
        for signal in SIGNALS:
            for threshold in _thresholds(rows, signal):
                for above in (True, False):
                    test = Condition(signal, above, threshold)
                    inside = [r["bad"] for r in rows if test.holds(r)]
                    gain = _gain(sum(inside), len(inside) - sum(inside), bad, len(rows) - bad)
                    if gain > best_gain:
                        best, best_gain = test, gain
        if best is None:
            break
        rule.append(best)
        rows = [r for r in rows if best.holds(r)]
    return rule


def _worth(rule: list[Condition], rows: list[dict]) -> float:
    """Bad minus good rows covered, as a share of those covered; an unused rule is worth nothing."""
    inside = [r["bad"] for r in rows if all(c.holds(r) for c in rule)]
    return (2 * sum(inside) - len(inside)) / len(inside) if inside else 0.0


def learn_rules(rows: list[dict], min_precision: float = 0.9) -> list[list[Condition]]:
    """Ordered rules (conjunctions) that mark bad rows, from dicts of the signals and ``bad`` (0 or 1).

    A rule is kept if at least ``min_precision`` of the rows that it covers are bad. No rows, or
    rows of one kind only, give no rules.
    """
    rules: list[list[Condition]] = []
    left = list(rows)
    while sum(r["bad"] for r in left) >= 3 and len(rules) < 12:
        growing = [r for i, r in enumerate(left) if i % 3]
        pruning = [r for i, r in enumerate(left) if i % 3 == 0]
        rule = _grow(growing)
        while len(rule) > 1 and _worth(rule[:-1], pruning) >= _worth(rule, pruning):
            rule = rule[:-1]
        covered = [r for r in left if rule and all(c.holds(r) for c in rule)]
        if not covered or sum(r["bad"] for r in covered) < min_precision * len(covered):
            break
        rules.append(rule)
        left = [r for r in left if not all(c.holds(r) for c in rule)]
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one expression: the number of the first rule that fires, null if none does."""
    result = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        fires = rule[0].column()
        for condition in rule[1:]:
            fires = fires & condition.column()
        result = F.when(fires, F.lit(number)).otherwise(result)
    return result


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> list[dict]:
    """The signals of at most ``max_rows`` labelled documents, with ``bad`` = 1 where quality is 0."""
    chosen = F.broadcast(labelled_sample(labels, "quality", max_rows))
    rows = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    signals = rows.select("doc_id", *[F.expr(e).alias(name) for name, e in SIGNALS.items()])
    found = signals.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    return [r.asDict() | {"bad": int(r["label"] == 0)} for r in found]


def judge_documents(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """``text_statistics`` with base_failed, rule (the first that fires, null if none) and kept.

    ``base_failed`` marks texts under ten words or with over a fifth of their words in repeated
    windows.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = text_statistics(docs).withColumn("base_failed", failed).withColumn("rule", verdict(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from ``labels.quality``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_rules(labelled_statistics(docs, read_table(spark, data_dir, "labels")))
    return judge_documents(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
