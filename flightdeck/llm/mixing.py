"""Mixing sources to target weights, with a cap on how often a source repeats.

The word budget is shared among sources by weight. A source whose share exceeds ``max_epochs``
times its size is clamped there and the excess goes to the others by weight, until no share is
too large: the level to which water rises in vessels of different height. With the sources in
order of height per weight, running sums give that level in one step.

A source's target is reached by whole repetitions of all its documents and one more repetition of
a seeded random part. That part is a prefix of the source in the order of a seeded hash, cut where
its words reach what is missing. The cut is found from sums per hash range and one window over
the single range that holds it, so that no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.common import WORD_GAP, broadcast_if_small, read_table, settled

#: Bits of the hash that name a range, and the shift that leaves them.
RANGE_BITS = 10
RANGE_SHIFT = 63 - RANGE_BITS

#: Sources up to which the table of source plans is broadcast.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")).cast("long")


def draw(seed: int) -> Column:
    """A document's place (0 to 2^63 - 1) in the seeded random order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << 63) - 1))


def cyclic_weights(sources: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """``sources`` with a ``weight``: the pattern repeated over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    return sources.withColumn("weight", F.get(weights, place % len(pattern)))


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """(source, source_size, weight) with ``target``: the words that each source should give.

    The targets sum to ``share`` times all words, or to ``max_epochs`` times all words if that is
    less. A source without words has target 0.
    """
    everything = Window.partitionBy()
    by_height = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    lower = by_height.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(lower), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(lower), F.lit(0.0)))
    levels = sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))).withColumn("level", level)
    water = F.max(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return levels.withColumn("water", water).select(
        "source", "source_size", "weight",
        F.least("cap", F.coalesce(F.col("water") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def source_plans(sized: DataFrame, pattern: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """One row per source: source_size, target, ``whole`` repetitions and ``last_draw``.

    ``sized`` holds (source, size, draw) of every document. Documents with a draw up to
    ``last_draw`` are taken once more than ``whole`` times.
    """
    ranges = sized.groupBy("source", F.shiftright("draw", RANGE_SHIFT).alias("range")).agg(F.sum("size").alias("size"))
    ranges = settled(ranges, "mixing")
    sources = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = fill_targets(cyclic_weights(sources, pattern), share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plans = targets.withColumn("whole", whole.cast("int")).withColumn(
        "missing", F.col("target") - F.col("whole") * F.col("source_size")
    )
    before = F.coalesce(
        F.sum("size").over(Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    cut_range = (
        ranges.withColumn("before", before).alias("r")
        .join(plans.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .where((F.col("before") < F.col("missing")) & (F.col("missing") <= F.col("before") + F.col("size")))
        .select("p.source", "range", (F.col("missing") - F.col("before")).alias("rest"))
    )
    cut_range = broadcast_if_small(cut_range, BROADCAST_SOURCES).alias("c")
    middle = F.sum("size").over(Window.partitionBy("d.source").orderBy("draw")) - F.col("size") / 2
    cuts = (
        sized.alias("d")
        .join(
            cut_range,
            F.col("d.source").eqNullSafe(F.col("c.source")) & (F.shiftright("draw", RANGE_SHIFT) == F.col("c.range")),
        )
        .withColumn("middle", middle)
        .groupBy("c.source", "c.range")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("draw"))).alias("last"))
        .select("source", F.coalesce("last", F.shiftleft(F.col("range"), RANGE_SHIFT) - 1).alias("last_draw"))
    )
    return (
        plans.alias("p").join(cuts.alias("k"), F.col("p.source").eqNullSafe(F.col("k.source")), "left")
        .select("p.source", "source_size", "target", "whole", F.coalesce("last_draw", F.lit(-1)).alias("last_draw"))
    )


def with_repetitions(docs: DataFrame, plans: DataFrame) -> DataFrame:
    """``docs`` (with ``source`` and ``draw``) beside their source's plan, with ``repetitions``."""
    plans = broadcast_if_small(plans.withColumnRenamed("source", "plan_source"), BROADCAST_SOURCES)
    joined = docs.join(plans, docs["source"].eqNullSafe(plans["plan_source"])).drop("plan_source")
    return joined.withColumn("repetitions", F.col("whole") + (F.col("draw") <= F.col("last_draw")).cast("int"))


def mix_documents(
    docs: DataFrame, pattern: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2, seed: int = 17
) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, in the columns of ``docs``.

    Sources are weighted by ``pattern`` (see ``cyclic_weights``) and together give ``share`` times
    all words. Documents without words add nothing to a target and are repeated like the others of
    their source. Rows with a null source form a source of their own. An empty table stays empty.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source").withColumn("draw", draw(seed))
    sized = settled(rows.select("source", word_count(F.col("text")).alias("size"), "draw"), "mixing")
    taken = with_repetitions(rows.select("row", "source", "draw"), source_plans(sized, pattern, share, max_epochs))
    copies = taken.where("repetitions > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("repetitions"))))
    return copies.select("row.*")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of 150% of all words takes of every document: (doc_id, size, source_size, target, taken).

    Sources weigh 3, 1, 2 in turn and repeat at most twice. ``taken`` counts a document's words as
    often as the mix repeats it.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    sized = settled(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(17).alias("draw")), "mixing")
    plans = source_plans(sized, (3, 1, 2), 1.5, 2)
    return with_repetitions(sized, plans).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken")
    )
