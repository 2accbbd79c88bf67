"""Who flew each aircraft, how many there were, and where they stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions import local_date
from flightdeck.plans.rotations import AIRCRAFT_TURNAROUNDS_SQL, aircraft_turnarounds
from flightdeck.session import fresh_dir
from flightdeck.sources import tables


def aircraft_operator_periods(positions: DataFrame) -> DataFrame:
    """Periods in which a registration was operated by one airline, without gaps.

    ``valid_to`` is the start of the next period, null for the last one. Codes are compared in upper case
    without outer spaces. A poll that shows several airlines for a registration doesn't count.
    """
    code = lambda c: F.nullif(F.upper(F.trim(c)), F.lit(""))
    polls = (
        positions.select(code("registration").alias("registration"), code("airline_iata").alias("airline_iata"), "snapshot_epoch", "id")
        .dropna(subset=["registration", "airline_iata"])
        .groupBy("registration", "snapshot_epoch")
        .agg(F.min("airline_iata").alias("airline_iata"), F.max("airline_iata").alias("other"), F.collect_set("id").alias("ids"))
        .where("airline_iata = other")
    )
    in_order = Window.partitionBy("registration").orderBy("snapshot_epoch")
    changed = F.lag("airline_iata").over(in_order).eqNullSafe(F.col("airline_iata"))
    periods = (
        polls.withColumn("begins", (~changed).cast("int")).withColumn("period", F.sum("begins").over(in_order))
        .groupBy("registration", "airline_iata", "period")
        .agg(F.min("snapshot_epoch").alias("valid_from"), F.max("snapshot_epoch").alias("last_seen"),
             F.array_size(F.array_distinct(F.flatten(F.collect_set("ids")))).cast("long").alias("n_flights"))
    )
    following = Window.partitionBy("registration").orderBy("valid_from")
    return periods.select(
        "registration", "airline_iata", "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "last_seen", "n_flights")


def with_operator(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """``rows`` (with registration and snapshot_epoch) plus ``operator``, the airline that had the aircraft then.

    It is null before an aircraft's first period and for unknown registrations.
    """
    p = periods.select(F.col("registration").alias("_registration"), F.col("airline_iata").alias("operator"), "valid_from", "valid_to")
    during = (F.col("snapshot_epoch") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("snapshot_epoch") < F.col("valid_to")))
    same = F.upper(F.trim("registration")) == F.col("_registration")
    return rows.join(p, same & during, "left").select(*rows.columns, "operator")


def run_aircraft_operator_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the periods as a table, for joins such as ``with_operator``, and return it."""
    path = fresh_dir(spark, "operator_periods")
    periods = aircraft_operator_periods(tables.positions(spark, data_dir))
    periods.write.parquet(path)
    return spark.read.schema(periods.schema).parquet(path)


AIRCRAFT_OPERATOR_PERIODS_SQL = """
WITH seen AS (
    SELECT upper(trim(registration)) AS registration, upper(trim(airline_iata)) AS airline_iata, snapshot_epoch AS t, id
    FROM flight_positions WHERE trim(registration) <> '' AND trim(airline_iata) <> ''
), polls AS (
    SELECT registration, t, min(airline_iata) AS airline_iata FROM seen GROUP BY registration, t HAVING count(DISTINCT airline_iata) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY registration ORDER BY t)
              - row_number() OVER (PARTITION BY registration, airline_iata ORDER BY t) AS run FROM polls
), periods AS (
    SELECT registration, r.airline_iata, min(t) AS valid_from, max(t) AS last_seen, count(DISTINCT id) AS n_flights
    FROM runs r JOIN seen s USING (registration, t) GROUP BY registration, r.airline_iata, run
)
SELECT registration, airline_iata, valid_from, lead(valid_from) OVER (PARTITION BY registration ORDER BY valid_from) AS valid_to,
       last_seen, n_flights
FROM periods
"""

# Stretches of time, in seconds, whose arrivals and departures are added up apart.
STRETCH = 86_400


def peak_aircraft_on_ground(turnarounds: DataFrame) -> DataFrame:
    """Per airport the most aircraft that stood there at once, from when on, and for how many seconds in all.

    An aircraft stands from its arrival up to, but not in, the second of its departure. Each stretch of time
    starts with the aircraft left over from those before, so that a busy airport's history is not added up
    in one task.
    """
    stays = turnarounds.where("arrival_time < next_departure_time")
    ends = F.array(
        F.struct(F.col("arrival_time").alias("time"), F.lit(1).alias("change"), F.lit(1).alias("stays")),
        F.struct(F.col("next_departure_time").alias("time"), F.lit(-1).alias("change"), F.lit(0).alias("stays")),
    )
    changes = (
        stays.select("airport_iata", F.explode(ends).alias("e")).groupBy("airport_iata", "e.time")
        .agg(F.sum("e.change").alias("change"), F.sum("e.stays").alias("stays"))
        .withColumn("stretch", F.floor(F.col("time") / STRETCH))
    )
    in_order = Window.partitionBy("airport_iata").orderBy("stretch")
    stretches = changes.groupBy("airport_iata", "stretch").agg(F.sum("change").alias("change"), F.min("time").alias("first")).select(
        "airport_iata", "stretch", (F.sum("change").over(in_order) - F.col("change")).alias("left_over"), F.lead("first").over(in_order).alias("after"))
    within = Window.partitionBy("airport_iata", "stretch").orderBy("time")
    levels = changes.join(stretches, ["airport_iata", "stretch"]).withColumns({
        "aircraft": F.col("left_over") + F.sum("change").over(within),
        "seconds": F.coalesce(F.lead("time").over(within), F.col("after")) - F.col("time"),
    })
    per_level = levels.groupBy("airport_iata", "aircraft").agg(
        F.sum("stays").alias("stays"), F.min("time").alias("since"), F.sum("seconds").alias("seconds"))
    return per_level.groupBy("airport_iata").agg(
        F.sum("stays").alias("n_stays"), F.max(F.struct("aircraft", "since", "seconds")).alias("peak")
    ).select("airport_iata", "n_stays", F.col("peak.aircraft").alias("peak_aircraft"), F.col("peak.since").alias("peak_from"),
             F.col("peak.seconds").alias("peak_seconds"))


def run_peak_aircraft_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_aircraft_on_ground(
        aircraft_turnarounds(tables.fleet_positions(spark, data_dir), tables.fleet_details(spark, data_dir)))


def summarise_aircraft(positions: DataFrame) -> DataFrame:
    """(day, airline_iata, aircraft): a mergeable summary of the transponders seen per Paris day and airline.

    The summary is a HyperLogLog sketch of about 0.8% error, at most 16 KB in size.
    """
    # An empty code is a value like others, but sketches pass over empty text.
    code = F.concat(F.lit("x"), F.col("icao_24bit"))
    return (
        positions.where("icao_24bit is not null")
        .groupBy(local_date(F.col("snapshot_epoch")).alias("day"), "airline_iata")
        .agg(F.hll_sketch_agg(code, 14).alias("aircraft"))
    )


def take_in_aircraft(positions: DataFrame, root: str) -> None:
    """Add the summaries of new rows to the table at ``root``. Taking in rows again changes no estimate."""
    summarise_aircraft(positions).write.mode("append").parquet(root)


def distinct_aircraft_rollup(summaries: DataFrame) -> DataFrame:
    """(level, day, airline_iata, est_aircraft) per day and airline, day, airline and in total, from summaries alone."""
    groups = {"day_airline": ("day", "airline_iata"), "day": ("day",), "airline": ("airline_iata",), "total": ()}
    whole = F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("est_aircraft")
    # Finer levels are merged once, and the coarser ones from them.
    finest = summaries.groupBy("day", "airline_iata").agg(F.hll_union_agg("aircraft").alias("aircraft"))
    out = None
    for level, keys in groups.items():
        rows = finest.groupBy(*keys).agg(whole)
        shown = [F.col(c) if c in keys else F.lit(None).cast(t).alias(c) for c, t in (("day", "date"), ("airline_iata", "string"))]
        rows = rows.select(F.lit(level).alias("level"), *shown, "est_aircraft")
        out = rows if out is None else out.unionByName(rows)
    return out.where("est_aircraft > 0")


def run_distinct_aircraft_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the history up to the newest day, then that day alone, and roll up the stored summaries."""
    root, positions = fresh_dir(spark, "aircraft_summaries"), tables.positions(spark, data_dir)
    day = local_date(F.col("snapshot_epoch"))
    newest = positions.agg(F.max(day).alias("day")).first()["day"]
    if newest is None:
        return distinct_aircraft_rollup(summarise_aircraft(positions))
    take_in_aircraft(positions.where(day < F.lit(newest)), root)
    take_in_aircraft(positions.where(day == F.lit(newest)), root)
    return distinct_aircraft_rollup(spark.read.parquet(root))


PEAK_AIRCRAFT_ON_GROUND_SQL = f"""
WITH stays AS (SELECT airport_iata, arrival_time AS a, next_departure_time AS d FROM ({AIRCRAFT_TURNAROUNDS_SQL}) WHERE arrival_time < next_departure_time),
times AS (SELECT DISTINCT airport_iata, unnest([a, d]) AS t FROM stays),
levels AS (
    SELECT t.airport_iata, t.t, lead(t.t) OVER (PARTITION BY t.airport_iata ORDER BY t.t) - t.t AS seconds,
           (SELECT count(*) FROM stays s WHERE s.airport_iata = t.airport_iata AND s.a <= t.t AND t.t < s.d) AS aircraft
    FROM times t
), peaks AS (SELECT * FROM levels QUALIFY rank() OVER (PARTITION BY airport_iata ORDER BY aircraft DESC) = 1)
SELECT airport_iata, (SELECT count(*) FROM stays s WHERE s.airport_iata = peaks.airport_iata) AS n_stays,
       max(aircraft) AS peak_aircraft, min(t) AS peak_from, sum(seconds)::BIGINT AS peak_seconds
FROM peaks GROUP BY airport_iata
"""
