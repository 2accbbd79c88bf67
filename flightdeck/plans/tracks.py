"""Flown paths: where each flight really went, from polled positions and document trails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions import epoch_micros, haversine_km
from flightdeck.session import fresh_dir
from flightdeck.sources import tables
from flightdeck.sources.details import trail_points


def track_points(positions: DataFrame, details: DataFrame) -> DataFrame:
    """(id, time, latitude, longitude), one point per flight and second.

    A polled point wins over one of a trail, then the smallest latitude and longitude.
    """
    place = ["latitude", "longitude"]
    polled = positions.select("id", "time", *place, F.lit(0).alias("source"))
    points = polled.unionByName(trail_points(details).withColumn("source", F.lit(1)))
    return (
        points.dropna(subset=["time", *place])
        .groupBy("id", "time").agg(F.min(F.struct("source", *place)).alias("point"))
        .select("id", "time", *[f"point.{c}" for c in place])
    )


def flown_tracks(points: DataFrame) -> DataFrame:
    """Distance flown along ``points`` and from the first to the last one, for flights with two or more."""
    here, before = (F.col("latitude"), F.col("longitude")), (F.col("before.latitude"), F.col("before.longitude"))
    place = F.struct("latitude", "longitude")
    legs = points.withColumn("before", F.lag(place).over(Window.partitionBy("id").orderBy("time")))
    flights = legs.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum(haversine_km(*before, *here)).alias("flown_km"),
        F.min_by(place, "time").alias("a"),
        F.max_by(place, "time").alias("b"),
    )
    direct = haversine_km(*[F.col(f"{end}.{c}") for end in "ab" for c in ("latitude", "longitude")])
    return flights.where("n_points >= 2").withColumn("direct_km", direct).drop("a", "b")


def run_flown_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the points of every flight as a table and measure the paths that they make."""
    path = fresh_dir(spark, "track_points")
    points = track_points(tables.positions(spark, data_dir), tables.details(spark, data_dir))
    points.write.parquet(path)
    return flown_tracks(spark.read.schema(points.schema).parquet(path))


FLOWN_TRACKS_SQL = """
WITH documents AS (
    SELECT id, payload::JSON AS p FROM (SELECT * FROM flight_details WHERE json_valid(payload) AND payload LIKE '{%')
), entries AS (SELECT id, unnest((p->'$.trail')::JSON[]) AS e FROM documents WHERE json_type(p->'$.trail') = 'ARRAY'),
points AS (
    SELECT id, time, latitude, longitude, 0 AS source FROM flight_positions
    UNION ALL
    SELECT id, (e->>'$.ts')::BIGINT, (e->>'$.lat')::DOUBLE, (e->>'$.lng')::DOUBLE, 1 FROM entries
), kept AS (
    SELECT id, time, radians(latitude) AS lat, radians(longitude) AS lon FROM points
    WHERE time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY source, latitude, longitude) = 1
), legs AS (
    SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0,
           first_value(lat) OVER w AS lat1, first_value(lon) OVER w AS lon1
    FROM kept WINDOW w AS (PARTITION BY id ORDER BY time)
), measured AS (
    SELECT *,
      12742.0 * asin(sqrt(least(1.0, sin((lat - lat0) / 2) ** 2 + cos(lat) * cos(lat0) * sin((lon - lon0) / 2) ** 2))) AS step,
      12742.0 * asin(sqrt(least(1.0, sin((lat - lat1) / 2) ** 2 + cos(lat) * cos(lat1) * sin((lon - lon1) / 2) ** 2))) AS direct
    FROM legs
)
SELECT id, count(*) AS n_points, min(time) AS first_time, max(time) AS last_time,
       sum(step) FILTER (WHERE lat0 IS NOT NULL) AS flown_km, arg_max(direct, time) AS direct_km
FROM measured GROUP BY id HAVING count(*) >= 2
"""


def position_at_fetch(details: DataFrame, positions: DataFrame) -> DataFrame:
    """Every detail row with its flight's last position reported when the document was fetched.

    Positions and fetches of a flight are put in one order of time, in which each fetch takes the last position
    before it. Rows that repeat a fetch are counted first and written out again at the end, and of the
    positions of one second only the one polled and landed last takes part.
    """
    place = ["latitude", "longitude", "altitude", "on_ground"]
    known = (
        positions.dropna(subset=["latitude", "longitude"]).groupBy("id", "time")
        .agg(F.max_by(F.struct(F.col("time").alias("position_time"), *place), F.struct("snapshot_epoch", "ingested_at")).alias("position"))
        .select("id", (F.col("time") * 1_000_000).alias("at"), "position", F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(0).cast("long").alias("n"))
    )
    fetches = details.groupBy("id", "fetched_at").agg(F.count(F.lit(1)).alias("n")).select(
        "id", epoch_micros(F.col("fetched_at")).alias("at"), F.lit(None).cast(known.schema["position"].dataType).alias("position"), "fetched_at", "n")
    so_far = Window.partitionBy("id").orderBy("at", "n").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("position", ignorenulls=True).over(so_far)
    placed = known.unionByName(fetches).withColumn("last", last).where("n > 0")
    return placed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select(
        "id", "fetched_at", "last.*", (F.col("at") / 1_000_000 - F.col("last.position_time")).alias("age_seconds"))


def run_position_at_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_at_fetch(tables.details(spark, data_dir), tables.positions(spark, data_dir))


POSITION_AT_FETCH_SQL = """
SELECT d.id, d.fetched_at, p.time AS position_time, p.latitude, p.longitude, p.altitude, p.on_ground,
       epoch_us(d.fetched_at) / 1e6 - p.time AS age_seconds
FROM (SELECT *, row_number() OVER () AS n FROM flight_details) d LEFT JOIN flight_positions p
  ON p.id = d.id AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND p.time * 1000000 <= epoch_us(d.fetched_at)
QUALIFY row_number() OVER (PARTITION BY d.n ORDER BY p.time DESC NULLS LAST, p.snapshot_epoch DESC, p.ingested_at DESC) = 1
"""
