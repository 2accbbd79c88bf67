"""Estimates, fits and searches over the whole history: heavy hitters, distinct aircraft,
duration quantiles, the duration/distance fit, track gaps and the nearest airport on the ground."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions import duration_hours, haversine_km
from flightdeck.operators.dimensions import bounded_broadcast, with_route
from flightdeck.operators.polls import newest_poll
from flightdeck.operators.spatial import nearest_airports
from flightdeck.plans.common import AIRPORT_DIMENSION_SQL, dimension
from flightdeck.sources import tables

# ---------------------------------------------------------------------------------------------
# Heavy hitters and distinct counts

# Share of all polled rows from which an airline code is reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_heavy_hitter_airlines(positions: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """(airline_iata, est_rows) for codes holding at least ``share`` of all rows.

    Airline codes are short codes, so their domain is small: a per-code count with map-side
    combining sends at most one partial count per code per task through the shuffle, the same
    cost as merging per-task frequency sketches, and the counts it reports are exact. Rows with
    a NULL code count in the total but are never candidates.
    """
    counts = positions.groupBy("airline_iata").agg(F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .where(F.col("airline_iata").isNotNull() & (F.col("est_rows") >= F.col("_n") * F.lit(share)))
        .select("airline_iata", "est_rows")
    )


APPROX_HEAVY_HITTER_AIRLINES_SQL = """
SELECT airline_iata, count(*) AS est_rows FROM flight_positions WHERE airline_iata IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM flight_positions)
"""

# Relative standard deviation asked of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01


def approx_distinct_aircraft(positions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(airline_iata, est_aircraft): HyperLogLog++ estimate of distinct transponders per code.

    Each task keeps one fixed-size sketch per code and only sketches are shuffled, so memory
    does not grow with the number of aircraft.
    """
    return (
        positions.where(F.col("airline_iata").isNotNull())
        .groupBy("airline_iata")
        .agg(F.approx_count_distinct("icao_24bit", rsd).alias("est_aircraft"))
    )


# ---------------------------------------------------------------------------------------------
# Durations


def timed_rows(positions: DataFrame) -> DataFrame:
    """Rows with both flight times, plus duration_hours (negative values kept)."""
    return positions.where(F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull()).withColumn(
        "duration_hours", duration_hours(F.col("departure_time"), F.col("arrival_time"))
    )


# Rank accuracy of the quantile sketch: its rank error is at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_duration_quantiles(positions: DataFrame, dim: DataFrame) -> DataFrame:
    """(continent_origin, n, p50, p90, p99) of flight durations per origin continent."""
    rows = timed_rows(positions).select("origin_airport_iata", "duration_hours")
    routed = with_route(rows, dim, how="inner", ends=("origin",))
    q = F.percentile_approx("duration_hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        routed.groupBy("continent_origin")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("continent_origin", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def duration_distance_fit(positions: DataFrame, dim: DataFrame) -> DataFrame:
    """Per origin continent, the least-squares line duration_hours = intercept + slope * km.

    Training rows are timed rows reduced to one per (snapshot_epoch, id), with both route ends
    known and a distance. The fit uses Spark's ``regr_*`` aggregates (one pass, mergeable
    partial sums); continents with fewer than two distinct distances get no row.
    """
    rows = timed_rows(positions).dropDuplicates(["snapshot_epoch", "id"]).select(
        "origin_airport_iata", "destination_airport_iata", "duration_hours"
    )
    routed = with_route(rows, dim, how="inner")
    x = haversine_km(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon"))
    data = routed.select("continent_origin", x.alias("x"), F.col("duration_hours").alias("y")).where(
        F.col("x").isNotNull()
    )
    fit = data.groupBy("continent_origin").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.min("x").alias("_lo"),
        F.max("x").alias("_hi"),
    )
    return fit.where(F.col("_lo") < F.col("_hi")).select("continent_origin", "n", "slope", "intercept", "r2")


DURATION_DISTANCE_FIT_SQL = f"""
WITH dim AS ({AIRPORT_DIMENSION_SQL}),
t AS (SELECT * FROM flight_positions WHERE departure_time IS NOT NULL AND arrival_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY snapshot_epoch, id) = 1),
r AS (SELECT o.continent AS continent_origin, (t.arrival_time - t.departure_time) / 3600.0 AS y,
             pow(sin(radians(d.latitude - o.latitude) / 2), 2)
             + cos(radians(o.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - o.longitude) / 2), 2) AS h
      FROM t JOIN dim o ON t.origin_airport_iata = o.iata JOIN dim d ON t.destination_airport_iata = d.iata),
x AS (SELECT continent_origin, y, 2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS x FROM r)
SELECT continent_origin, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r2
FROM x WHERE x IS NOT NULL GROUP BY 1 HAVING min(x) < max(x)
"""

# ---------------------------------------------------------------------------------------------
# Track gaps


def flight_track_gaps(positions: DataFrame) -> DataFrame:
    """(id, gap_start, gap_end, n_missed): maximal runs of polls a flight missed between two
    sightings.

    Polls are numbered once in epoch order (the poll list is small: one row per feed poll).
    Each flight's distinct polls are then compared with the previous one in a window per id; a
    jump of more than one poll number is a gap.
    """
    polls = positions.select("snapshot_epoch").distinct()
    numbered = polls.withColumn("_n", F.row_number().over(Window.orderBy("snapshot_epoch"))).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    index = bounded_broadcast(numbered)
    # Distinct (id, poll) pairs are combined map-side, so the per-flight window sees at most one
    # row per poll.
    seen = positions.select("id", "snapshot_epoch").distinct().join(index, "snapshot_epoch")
    prev = F.lag("_n").over(Window.partitionBy("id").orderBy("_n"))
    jumps = seen.withColumn("_prev", prev).where(F.col("_n") - F.col("_prev") > 1)
    starts = bounded_broadcast(numbered.select(F.col("_n").alias("_s"), F.col("snapshot_epoch").alias("gap_start")))
    ends = bounded_broadcast(numbered.select(F.col("_n").alias("_e"), F.col("snapshot_epoch").alias("gap_end")))
    gaps = (
        jumps.withColumn("_s", F.col("_prev") + 1)
        .withColumn("_e", F.col("_n") - 1)
        .join(starts, "_s")
        .join(ends, "_e")
    )
    return gaps.select("id", "gap_start", "gap_end", (F.col("_e") - F.col("_s") + 1).cast("bigint").alias("n_missed"))


FLIGHT_TRACK_GAPS_SQL = """
WITH p AS (SELECT snapshot_epoch, row_number() OVER (ORDER BY snapshot_epoch) AS n
           FROM (SELECT DISTINCT snapshot_epoch FROM flight_positions)),
s AS (SELECT DISTINCT f.id, p.n FROM flight_positions f JOIN p USING (snapshot_epoch)),
j AS (SELECT id, n, lag(n) OVER (PARTITION BY id ORDER BY n) AS prev FROM s)
SELECT j.id, a.snapshot_epoch AS gap_start, b.snapshot_epoch AS gap_end, j.n - j.prev - 1 AS n_missed
FROM j JOIN p a ON a.n = j.prev + 1 JOIN p b ON b.n = j.n - 1 WHERE j.n - j.prev > 1
"""

# ---------------------------------------------------------------------------------------------
# Nearest airport


def nearest_airport_on_ground(poll_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """(id, airport_iata, country, distance_km) for every grounded aircraft with a position."""
    grounded = poll_rows.where(
        (F.col("on_ground") == 1) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("id", "latitude", "longitude")
    points = grounded.withColumn("_row", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    best = nearest_airports(points, dim, "_row")
    return points.join(best, "_row").select("id", "airport_iata", "country", "distance_km")


NEAREST_AIRPORT_ON_GROUND_SQL = f"""
WITH dim AS ({AIRPORT_DIMENSION_SQL}),
g AS (SELECT row_number() OVER () AS r, id, latitude AS lat, longitude AS lon FROM flight_positions
      WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM flight_positions)
        AND on_ground = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL),
c AS (SELECT g.r, g.id, dim.iata, dim.country, dim.latitude, dim.longitude,
             pow(sin(radians(dim.latitude - g.lat) / 2), 2)
             + cos(radians(g.lat)) * cos(radians(dim.latitude)) * pow(sin(radians(dim.longitude - g.lon) / 2), 2) AS h
      FROM g, dim),
d AS (SELECT *, 2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance_km FROM c)
SELECT id, iata AS airport_iata, country, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY r ORDER BY distance_km, iata, latitude, longitude) = 1
"""

# ---------------------------------------------------------------------------------------------
# Jobs


def run_approx_heavy_hitter_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_hitter_airlines(tables.positions(spark, data_dir))


def run_approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_aircraft(tables.positions(spark, data_dir))


def run_approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_duration_quantiles(tables.positions(spark, data_dir), dimension(spark, data_dir))


def run_duration_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_distance_fit(tables.positions(spark, data_dir), dimension(spark, data_dir))


def run_flight_track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_track_gaps(tables.positions(spark, data_dir))


def run_nearest_airport_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_airport_on_ground(newest_poll(tables.positions(spark, data_dir)), dimension(spark, data_dir))
