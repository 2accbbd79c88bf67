"""Iterative graph algorithms on edge DataFrames: hop distance, PageRank, connected components.

Every round is one or two joins and an aggregate over the node and edge tables. The state
carried from round to round is written with ``checkpoint()`` to the cluster's shared checkpoint
folder, which cuts the lineage (the plan stays one round long) and lets a lost executor's work
be read back instead of recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.dimensions import BROADCAST_ROW_LIMIT
from flightdeck.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hop_distances(edges: DataFrame, source: str, max_rounds: int | None = None) -> DataFrame:
    """(node, hops): least number of directed edges (src -> dst) from ``source`` to each
    reachable node, 0 for the source. Breadth-first: each round expands only the frontier."""
    spark = edges.sparkSession
    edges = _cut(edges.select("src", "dst").distinct())
    # The visited set and the frontier hold nodes only; they are broadcast while the number of
    # distinct edge ends is within the bound, so the edge table is never shuffled.
    n_nodes = edges.select(F.col("src").alias("v")).union(edges.select("dst")).distinct().count()
    small = n_nodes <= BROADCAST_ROW_LIMIT
    visited = _cut(spark.createDataFrame([(source, 0)], "node string, hops int"))
    frontier = visited.select("node")
    hops = 0
    while max_rounds is None or hops < max_rounds:
        hops += 1
        front = F.broadcast(frontier) if small else frontier
        seen = F.broadcast(visited) if small else visited
        reached = (
            edges.join(front, front["node"] == edges["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(seen, "node", "left_anti")
        )
        frontier = _cut(reached)
        if frontier.isEmpty():
            break
        visited = _cut(visited.unionByName(frontier.withColumn("hops", F.lit(hops))))
    return visited


# Rounds between two checkpoints of the PageRank scores; the rounds in between are cached.
ROUNDS_PER_CHECKPOINT = 5


def pagerank(
    weighted_edges: DataFrame, damping: float = 0.85, tol: float | None = None, max_rounds: int = 500
) -> DataFrame:
    """(node, score): PageRank of a weighted directed graph (src, dst, weight).

    Each node passes ``damping`` of its score to its successors in proportion to edge weight;
    nodes without successors spread theirs evenly over all nodes; every node also receives
    (1 - damping) / N. Scores sum to 1. Each round is one job: the new scores are cached and a
    single aggregate over them gives both the L1 change and the next round's dangling mass;
    every ``ROUNDS_PER_CHECKPOINT`` rounds the scores are checkpointed to cut the lineage.
    Rounds stop when the change bounds the remaining error of every score below ``tol``
    relative to the smallest possible score, (1 - damping) / N (default tol 5e-5, half the
    1e-4 relative accuracy the scores are published with).
    """
    spark = weighted_edges.sparkSession
    e = weighted_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out_w = e.groupBy("src").agg(F.sum("weight").alias("out"))
    shares = _cut(e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")))
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = _cut(nodes.join(has_out, "node", "left").select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")
    tol = 5e-5 if tol is None else tol
    # ||r_k - r*||_1 <= d / (1 - d) * ||r_k - r_(k-1)||_1; stop when that is below tol * (1 - d) / N.
    threshold = tol * (1 - damping) / n * (1 - damping) / damping
    # Node-sized tables (scores, contributions) are broadcast when the node count is within the
    # bound; the edge table is then never shuffled. Above it the rounds use shuffle joins.
    small = n <= BROADCAST_ROW_LIMIT
    ranks = _cut(nodes.select("node", "has_out", F.lit(1.0 / n).alias("score")))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    cached = []
    for done in range(1, max_rounds + 1):
        sender = F.broadcast(ranks) if small else ranks
        contrib = (
            shares.join(sender, sender["node"] == shares["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("c"))
        )
        base = (1 - damping) / n + damping * dangling / n
        new = ranks.join(F.broadcast(contrib) if small else contrib, "node", "left").select(
            "node",
            "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("score"),
            F.col("score").alias("_old"),
        )
        new = _cut(new) if done % ROUNDS_PER_CHECKPOINT == 0 else new.persist()
        stats = new.agg(
            F.sum(F.abs(F.col("score") - F.col("_old"))).alias("diff"),
            F.sum(F.when(~F.col("has_out"), F.col("score")).otherwise(0.0)).alias("dangling"),
        ).first()
        if done % ROUNDS_PER_CHECKPOINT == 0:
            for df in cached:
                df.unpersist()
            cached = []
        else:
            cached.append(new)
        ranks = new.drop("_old")
        dangling = stats["dangling"] or 0.0
        if stats["diff"] < threshold:
            return ranks.select("node", "score")
    raise RuntimeError(f"scores still change after {max_rounds} rounds")


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, component, size): undirected connected components of (src, dst) edges.

    The component label is the smallest node name in the group. Each round a node takes the
    smallest label among itself and its neighbours, then the label of its label (pointer
    jumping), which roughly halves the remaining distance to the group minimum.
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = _cut(both.where(F.col("src") != F.col("dst")).distinct())
    nodes = both.select(F.col("src").alias("node")).distinct()
    labels = _cut(nodes.select("node", F.col("node").alias("label")))
    small = labels.count() <= BROADCAST_ROW_LIMIT
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        lab = F.broadcast(labels) if small else labels
        from_neighbours = (
            links.join(lab, links["dst"] == lab["node"])
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("label").alias("nl"))
        )
        step = labels.join(from_neighbours, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        parent = step.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        jumped = step.join(parent, step["label"] == parent["_p"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label")
        )
        jumped = _cut(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        )
        labels = jumped
        if changed.isEmpty():
            break
    sizes = labels.groupBy(F.col("label").alias("component")).agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, labels["label"] == sizes["component"]).select("node", "component", "size")


def chain_positions(links: DataFrame) -> DataFrame:
    """(node, head, steps) for every ``node`` of ``links`` (node, previous), which form chains without branches.

    ``head`` is the first node of the chain and ``steps`` how far the node is behind it. Each round doubles
    the distance that a node looks back. No links give no rows.
    """
    behind = _cut(links.select("node", F.col("previous").alias("head"), F.lit(1).alias("steps")))
    while True:
        ahead = behind.select(F.col("node").alias("head"), F.col("head").alias("further"), F.col("steps").alias("more"))
        joined = _cut(behind.join(ahead, "head", "left"))
        behind = joined.select("node", F.coalesce("further", "head").alias("head"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
        if joined.where("further is not null").isEmpty():
            return behind
