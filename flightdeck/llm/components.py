"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.common import settled


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links`` (columns ``a`` and ``b``, long).

    A component is named after its smallest node. Each round gives a node the smallest name among
    its neighbours, then that name's own name, which halves the distances that are left. Every
    round is written to the shared folder. No links give no rows.
    """
    both = settled(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "components")
    names = settled(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other")).select(
        "node", F.least("node", "other").alias("component")), "components")
    while True:
        near = both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = names.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        nearer = settled(nearer, "components")
        jumped = nearer.alias("n").join(
            nearer.select(F.col("node").alias("component"), F.col("component").alias("next")), "component"
        )
        names = settled(jumped.select("node", F.least("component", "next").alias("component"), "old"), "components")
        if names.where("component <> old").isEmpty():
            return names.select("node", "component")
        names = names.select("node", "component")
