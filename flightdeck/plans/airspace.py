"""The air around an airport, polled every few seconds: encounters, holding circles and lost tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions import EARTH_RADIUS_KM, haversine_km
from flightdeck.operators.graph import chain_positions
from flightdeck.sources import tables

# Least distance between two aircraft: 5 nautical miles, or 1,000 feet of altitude.
SEPARATION_KM, SEPARATION_FEET = 9.26, 1000

# Edges of the cells in which aircraft look for each other. Far above the separation, so that most
# aircraft reach into few cells beside their own.
CELL_KM, CELL_FEET = 40.0, 4000.0


def _reach(value: Column, size: float, distance: float) -> Column:
    """The cells of ``size`` that hold any value within ``distance`` of ``value``."""
    cell = lambda v: F.floor(v / size).cast("int")
    return F.sequence(cell(value - distance), cell(value + distance))


def close_encounters(positions: DataFrame, km: float = SEPARATION_KM, feet: int = SEPARATION_FEET) -> DataFrame:
    """Pairs of ids that were airborne in one poll less than ``km`` and ``feet`` apart, each pair once.

    Aircraft meet in cells of one poll. Cells are cubes around the earth's centre, in which the straight
    distance between two places is at most the one along the surface, so that neither the poles nor 180
    degrees of longitude need a rule of their own.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {
        "x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM,
        "z": F.sin(lat) * EARTH_RADIUS_KM, "h": F.col("altitude").cast("double"),
    }
    limits = {"x": (CELL_KM, km), "y": (CELL_KM, km), "z": (CELL_KM, km), "h": (CELL_FEET, feet)}
    place = ["id", "latitude", "longitude", "altitude"]
    flying = (
        positions.where("on_ground = 0").select("snapshot_epoch", *place).dropna(subset=place[1:]).distinct()
    )
    cells = list(axes)
    here = flying.select("snapshot_epoch", F.struct(*place).alias("b"), *[F.floor(v / limits[c][0]).cast("int").alias(c) for c, v in axes.items()])
    near = flying.select("snapshot_epoch", F.struct(*place).alias("a"), *[_reach(v, *limits[c]).alias(c) for c, v in axes.items()])
    for c in cells:
        near = near.withColumn(c, F.explode(c))
    distance = haversine_km(*[F.col(f"{end}.{c}") for end in "ab" for c in ("latitude", "longitude")])
    met = near.join(here, ["snapshot_epoch", *cells]).where(
        (F.col("a.id") < F.col("b.id")) & (F.abs(F.col("a.altitude") - F.col("b.altitude")) < feet) & (distance < km))
    polls = met.groupBy(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), "snapshot_epoch").agg(F.min(distance).alias("km"))
    return polls.groupBy("id_a", "id_b").agg(
        F.min("snapshot_epoch").alias("first_epoch"), F.max("snapshot_epoch").alias("last_epoch"),
        F.count(F.lit(1)).alias("n_polls"), F.min("km").alias("min_km"))


def run_close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_encounters(tables.area_positions(spark, data_dir))


CLOSE_ENCOUNTERS_SQL = """
WITH flying AS (
    SELECT DISTINCT snapshot_epoch, id, radians(latitude) AS lat, radians(longitude) AS lon, altitude
    FROM area_positions WHERE on_ground = 0 AND latitude IS NOT NULL AND longitude IS NOT NULL AND altitude IS NOT NULL
), pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, snapshot_epoch,
      12742.0 * asin(sqrt(least(1.0, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
    FROM flying a JOIN flying b USING (snapshot_epoch) WHERE a.id < b.id AND abs(a.altitude - b.altitude) < 1000
)
SELECT id_a, id_b, min(snapshot_epoch) AS first_epoch, max(snapshot_epoch) AS last_epoch,
       count(DISTINCT snapshot_epoch) AS n_polls, min(km) AS min_km
FROM pairs WHERE km < 9.26 GROUP BY id_a, id_b
"""


def holding_patterns(positions: DataFrame, degrees: int = 360) -> DataFrame:
    """Flights that turned by at least ``degrees`` in one direction, on balance, before they landed.

    The heading is added up from poll to poll. The greatest turn that ends in a poll is then the
    difference to the least or greatest sum before it, of which the latest is the closest in time.
    """
    polls = positions.groupBy("id", "snapshot_epoch").agg(
        F.min(F.when(F.col("on_ground") == 0, F.col("heading"))).alias("heading"),
        F.coalesce(F.max("on_ground") == 1, F.lit(False)).alias("grounded"),
        F.min("destination_airport_iata").alias("airport_iata"),
    )
    flight = Window.partitionBy("id")
    so_far = flight.orderBy("snapshot_epoch").rowsBetween(Window.unboundedPreceding, -1)
    down = F.col("grounded") & F.coalesce(F.count("heading").over(so_far) > 0, F.lit(False))
    flown = (
        polls.withColumn("down", F.when(down, F.col("snapshot_epoch")))
        .withColumns({"landed": F.min("down").over(flight), "airport_iata": F.min("airport_iata").over(flight)})
        .where("snapshot_epoch < landed and heading is not null")
    )
    in_order = flight.orderBy("snapshot_epoch")
    right = F.pmod(F.col("heading") - F.lag("heading").over(in_order), F.lit(360))
    turned = flown.withColumn("step", F.coalesce(F.when(right > 180, right - 360).otherwise(right), F.lit(0)))
    turned = turned.withColumn("sum", F.sum("step").over(in_order))
    start = lambda sign: F.max(F.struct((sign * F.col("sum")).alias("sum"), "snapshot_epoch")).over(so_far)
    turns = turned.withColumns({"least": start(-1), "most": start(1)}).select(
        "id", "airport_iata", F.col("snapshot_epoch").alias("held_to"),
        F.explode(F.array(
            F.struct((F.col("sum") + F.col("least.sum")).alias("turn"), F.col("least.snapshot_epoch").alias("held_from")),
            F.struct((F.col("most.sum") - F.col("sum")).alias("turn"), F.col("most.snapshot_epoch").alias("held_from")),
        )).alias("t"),
    ).where(F.col("t.turn") >= degrees)
    best = F.struct((-F.col("t.turn")).alias("minus_turn"), (F.col("held_to") - F.col("t.held_from")).alias("seconds"), F.col("t.held_from").alias("held_from"))
    found = turns.groupBy("id", "airport_iata").agg(F.min(best).alias("b"))
    return found.select(
        "id", "airport_iata", (-F.col("b.minus_turn")).cast("long").alias("turn_degrees"),
        F.floor(-F.col("b.minus_turn") / 360).cast("long").alias("n_circles"),
        F.col("b.held_from").alias("held_from"), (F.col("b.held_from") + F.col("b.seconds")).alias("held_to"))


def run_holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return holding_patterns(tables.area_positions(spark, data_dir))


HOLDING_PATTERNS_SQL = """
WITH headings AS (
    SELECT id, snapshot_epoch AS t, min(heading) AS heading FROM area_positions
    WHERE on_ground = 0 AND heading IS NOT NULL GROUP BY ALL
), landings AS (
    SELECT id, min(snapshot_epoch) AS landed
    FROM area_positions JOIN (SELECT id, min(t) AS first FROM headings GROUP BY id) USING (id)
    WHERE on_ground = 1 AND snapshot_epoch > first GROUP BY id
), steps AS (
    SELECT id, t, (heading - lag(heading) OVER (PARTITION BY id ORDER BY t) + 720) % 360 AS turn
    FROM headings JOIN landings USING (id) WHERE t < landed
), sums AS (
    SELECT id, t, coalesce(sum(CASE WHEN turn > 180 THEN turn - 360 ELSE turn END) OVER (PARTITION BY id ORDER BY t), 0) AS s FROM steps
), pairs AS (
    SELECT id, a.t AS held_from, b.t AS held_to, abs(b.s - a.s) AS turn FROM sums a JOIN sums b USING (id) WHERE a.t < b.t
)
SELECT id, (SELECT min(destination_airport_iata) FROM area_positions p WHERE p.id = pairs.id) AS airport_iata,
       turn::BIGINT AS turn_degrees, (turn // 360)::BIGINT AS n_circles, held_from, held_to
FROM pairs WHERE turn >= 360
QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn DESC, held_to - held_from, held_from) = 1
"""

# What tells one aircraft from another.
MARKS = ("icao_24bit", "registration", "callsign")

# Longest time, in seconds, for which a flight can be lost and still be found again.
LOST_FOR = 1800


def relinked_flights(positions: DataFrame, lost_for: int = LOST_FOR) -> DataFrame:
    """(id, journey_id, part_no, gap_seconds): ids that continue each other, for every id.

    An id continues another if it appears in the air within ``lost_for`` seconds after the other was lost in
    the air, shares a mark with it and contradicts none, and each is the nearest in time to the other.
    Only ids that share a mark and lie in the same or the next stretch of time are compared.
    """
    marks = {m: F.min(F.nullif(F.upper(F.trim(m)), F.lit(""))).alias(m) for m in MARKS}
    grounded = F.max(F.coalesce(F.col("on_ground") == 1, F.lit(False)))
    polls = positions.groupBy("id", "snapshot_epoch").agg(grounded.alias("grounded"), *marks.values())
    tracks = polls.groupBy("id").agg(
        F.min("snapshot_epoch").alias("first"), F.max("snapshot_epoch").alias("last"),
        F.min_by("grounded", "snapshot_epoch").alias("starts_down"), F.max_by("grounded", "snapshot_epoch").alias("ends_down"),
        *[F.min(m).alias(m) for m in MARKS],
    )
    mark = F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), F.col(m).alias("value")) for i, m in enumerate(MARKS)])).alias("mark")
    stretch = lambda c: F.floor(F.col(c) / lost_for)
    ended = tracks.where("not ends_down").select(F.struct("id", "last", *MARKS).alias("a"), mark, stretch("last").alias("stretch"))
    ended = ended.withColumn("stretch", F.explode(F.array(F.col("stretch"), F.col("stretch") + 1)))
    begun = tracks.where("not starts_down").select(F.struct("id", "first", *MARKS).alias("b"), mark, stretch("first").alias("stretch"))
    gap = F.col("b.first") - F.col("a.last")
    agrees = F.lit(True)
    for m in MARKS:
        agrees &= F.coalesce(F.col(f"a.{m}") == F.col(f"b.{m}"), F.lit(True))
    pairs = ended.where("mark.value is not null").join(begun, ["mark", "stretch"]).where(gap.between(1, lost_for) & agrees)
    pairs = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("b.first").alias("first"), F.col("a.last").alias("last"))
    onwards = pairs.groupBy("a").agg(F.min(F.struct("first", "b")).alias("next"))
    backwards = pairs.groupBy("b").agg(F.min(F.struct((-F.col("last")).alias("last"), "a")).alias("previous"))
    links = onwards.select("a", F.col("next.b").alias("b"), F.col("next.first").alias("first")).join(
        backwards.select(F.col("previous.a").alias("a"), "b", (-F.col("previous.last")).alias("last")), ["a", "b"])
    gaps = links.select(F.col("b").alias("id"), (F.col("first") - F.col("last")).alias("gap_seconds"))
    places = chain_positions(links.select(F.col("b").alias("node"), F.col("a").alias("previous")))
    return tracks.select("id").join(gaps, "id", "left").join(places.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("head", "id").alias("journey_id"), (F.coalesce("steps", F.lit(0)) + 1).cast("long").alias("part_no"), "gap_seconds")


def run_relinked_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return relinked_flights(tables.area_positions(spark, data_dir))


RELINKED_FLIGHTS_SQL = """
WITH RECURSIVE ends AS (SELECT id, min(snapshot_epoch) AS first, max(snapshot_epoch) AS last,
    min(nullif(upper(trim(icao_24bit)), '')) AS m1, min(nullif(upper(trim(registration)), '')) AS m2, min(nullif(upper(trim(callsign)), '')) AS m3
    FROM area_positions GROUP BY id
), tracks AS (
    SELECT *, first IN (SELECT snapshot_epoch FROM area_positions p WHERE p.id = ends.id AND on_ground = 1) AS starts_down,
              last IN (SELECT snapshot_epoch FROM area_positions p WHERE p.id = ends.id AND on_ground = 1) AS ends_down FROM ends
), pairs AS (
    SELECT a.id AS a, b.id AS b, b.first, a.last FROM tracks a JOIN tracks b ON b.first - a.last BETWEEN 1 AND 1800
    WHERE NOT a.ends_down AND NOT b.starts_down AND coalesce(a.m1 = b.m1, a.m2 = b.m2, a.m3 = b.m3, false)
      AND coalesce(a.m1 = b.m1, true) AND coalesce(a.m2 = b.m2, true) AND coalesce(a.m3 = b.m3, true)
), links AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY a ORDER BY first, b) = 1 AND row_number() OVER (PARTITION BY b ORDER BY last DESC, a) = 1
), journeys AS (
    SELECT id, id AS journey_id, 1 AS part_no, NULL::BIGINT AS gap_seconds FROM tracks WHERE id NOT IN (SELECT b FROM links)
    UNION ALL
    SELECT b, journey_id, part_no + 1, first - last FROM journeys JOIN links ON a = id
)
SELECT id, journey_id, part_no::BIGINT AS part_no, gap_seconds FROM journeys
"""
