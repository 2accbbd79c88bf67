"""The observed route network: hop distances from a hub, airport PageRank, connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import graph
from flightdeck.operators.ranking import top_rows
from flightdeck.sources import tables


def _routes(positions: DataFrame) -> DataFrame:
    return positions.where(
        F.col("origin_airport_iata").isNotNull() & F.col("destination_airport_iata").isNotNull()
    ).select(F.col("origin_airport_iata").alias("src"), F.col("destination_airport_iata").alias("dst"), "id")


def directed_edges(positions: DataFrame) -> DataFrame:
    """Distinct (src, dst) routes, both codes known, self-loops left out."""
    return _routes(positions).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def busiest_origin(positions: DataFrame) -> str | None:
    """The origin code with the most distinct flights departing from it; ties to the smallest."""
    counts = (
        positions.where(F.col("origin_airport_iata").isNotNull())
        .groupBy("origin_airport_iata")
        .agg(F.countDistinct("id").alias("n"))
    )
    row = top_rows(counts, [F.col("n").desc(), F.col("origin_airport_iata").asc()], 1).first()
    return None if row is None else row["origin_airport_iata"]


def airport_hop_distance(positions: DataFrame, source: str | None = None) -> DataFrame:
    """(airport_iata, hops): fewest legs from ``source`` (default: the busiest origin)."""
    source = busiest_origin(positions) if source is None else source
    if source is None:
        return positions.sparkSession.createDataFrame([], "airport_iata string, hops int")
    dist = graph.hop_distances(directed_edges(positions), source)
    return dist.select(F.col("node").alias("airport_iata"), F.col("hops").cast("int").alias("hops"))


AIRPORT_HOP_DISTANCE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT origin_airport_iata AS s, destination_airport_iata AS d FROM flight_positions
                     WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
                       AND origin_airport_iata <> destination_airport_iata),
src AS (SELECT origin_airport_iata AS node FROM flight_positions WHERE origin_airport_iata IS NOT NULL
        GROUP BY 1 ORDER BY count(DISTINCT id) DESC, 1 LIMIT 1),
bfs(node, hops) USING KEY (node) AS (
  SELECT node, 0 FROM src
  UNION
  SELECT e.d, min(b.hops) + 1 FROM bfs b JOIN e ON e.s = b.node
  WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.node = e.d)
  GROUP BY e.d)
SELECT node AS airport_iata, CAST(hops AS INTEGER) AS hops FROM bfs
"""


def airport_rank(positions: DataFrame, damping: float = 0.85) -> DataFrame:
    """(airport_iata, score): PageRank over routes weighted by distinct flights."""
    weighted = (
        _routes(positions)
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.countDistinct("id").cast("double").alias("weight"))
    )
    ranks = graph.pagerank(weighted, damping=damping)
    return ranks.select(F.col("node").alias("airport_iata"), "score")


def route_components(positions: DataFrame) -> DataFrame:
    """(airport_iata, component, size): airports linked by any route, direction ignored."""
    links = _routes(positions).select("src", "dst").distinct()
    comps = graph.connected_components(links)
    return comps.select(F.col("node").alias("airport_iata"), "component", "size")


def run_airport_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_hop_distance(tables.positions(spark, data_dir))


def run_airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_rank(tables.positions(spark, data_dir))


def run_route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_components(tables.positions(spark, data_dir))
