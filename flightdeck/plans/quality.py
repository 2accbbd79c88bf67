"""Data-quality reports and quarantines over the polled rows, documents and directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck import schemas
from flightdeck.functions import duration_hours, epoch_micros, utc_time
from flightdeck.operators import quality as q
from flightdeck.operators.dimensions import bounded_broadcast
from flightdeck.operators.polls import newest_poll
from flightdeck.plans.common import AIRPORT_DIMENSION_SQL, dimension
from flightdeck.session import fresh_dir
from flightdeck.sources import tables
from flightdeck.sources.airports import MISSING_CODE, airports_with_code
from flightdeck.sources.versions import read_version, write_version

# ---------------------------------------------------------------------------------------------
# Column fill


def run_column_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values neither NULL nor empty text, for every column of the polled rows."""
    return q.column_fill_counts(tables.positions(spark, data_dir))


COLUMN_FILL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND CAST(\"{c}\" AS VARCHAR) <> '') "
    f"AS n_filled, count(*) AS n_rows FROM flight_positions"
    for c in schemas.POSITION_COLUMNS
)


def run_drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polled rows without the columns that are NULL or empty in every row."""
    return q.drop_empty_columns(tables.positions(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Deduplication and landing order


def deduplicated_positions(positions: DataFrame) -> DataFrame:
    """One row per (snapshot_epoch, id): the earliest landing; exact copies collapse to one."""
    return q.first_per_key(positions, ["snapshot_epoch", "id"], [F.col("ingested_at").asc()])


def run_deduplicated_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the folder's positions into a new version of a table (which replaces the
    previous one for readers) and return it read back."""
    path = fresh_dir(spark, "deduplicated_positions")
    version = write_version(deduplicated_positions(tables.positions(spark, data_dir)), path)
    return read_version(spark, path, schemas.FLIGHT_POSITIONS, version)


# Exact when rows of a key that share the least ingested_at are copies of each other.
DEDUPLICATED_POSITIONS_SQL = """
SELECT * FROM flight_positions
QUALIFY row_number() OVER (PARTITION BY snapshot_epoch, id ORDER BY ingested_at) = 1
"""


def late_poll_report(positions: DataFrame) -> DataFrame:
    """Polls that landed after a newer poll had landed, with delay and how many newer ones.

    Two poll times (from 1970 on) agree down to some bit, where the newer one has a 1. So for every
    bit, polls form blocks that agree above it, and each pair meets in exactly one block. There, newer
    polls are counted along the landing order. Only the stretch in which landings of both halves
    overlap is sorted, which is short or empty unless polls landed late.
    """
    polls = positions.groupBy("snapshot_epoch").agg(
        F.min("ingested_at").alias("landed_at"), F.count(F.lit(1)).alias("n_rows")
    )
    halves = (
        polls.where("landed_at is not null")
        .select("*", epoch_micros(F.col("landed_at")).alias("_landed"), F.explode(F.sequence(F.lit(0), F.lit(61))).alias("_bit"))
        .withColumn("_block", F.expr("shiftright(snapshot_epoch, _bit + 1)"))
        .withColumn("_newer", F.expr("shiftright(snapshot_epoch, _bit) & 1"))
    )
    block = ["_bit", "_block"]
    overlaps = halves.groupBy(*block).agg(
        F.min(F.when(F.col("_newer") == 1, F.col("_landed"))).alias("_from"),
        F.max(F.when(F.col("_newer") == 0, F.col("_landed"))).alias("_to"),
    ).where("_from < _to")
    before = Window.partitionBy(*block).orderBy("_landed").rangeBetween(Window.unboundedPreceding, -1)
    late = (
        halves.join(overlaps, block).where("_landed between _from and _to")
        .withColumn("_before", F.sum("_newer").over(before))
        .where("_newer = 0")
        .groupBy("snapshot_epoch", "landed_at", "n_rows").agg(F.sum("_before").alias("newer_polls_before"))
        .where("newer_polls_before > 0")
    )
    delay = F.timestamp_diff("SECOND", utc_time(F.col("snapshot_epoch")), F.col("landed_at"))
    return late.select("snapshot_epoch", "landed_at", delay.cast("bigint").alias("delay_seconds"), "n_rows", "newer_polls_before")


LATE_POLL_REPORT_SQL = """
WITH p AS (SELECT snapshot_epoch, min(ingested_at) AS landed_at, count(*) AS n_rows
           FROM flight_positions GROUP BY snapshot_epoch),
n AS (SELECT a.snapshot_epoch, count(*) AS newer_polls_before FROM p a JOIN p b
      ON b.snapshot_epoch > a.snapshot_epoch AND b.landed_at < a.landed_at GROUP BY a.snapshot_epoch)
SELECT p.snapshot_epoch, p.landed_at,
       CAST(trunc(epoch(p.landed_at) - p.snapshot_epoch) AS BIGINT) AS delay_seconds,
       p.n_rows, n.newer_polls_before
FROM p JOIN n ON p.snapshot_epoch = n.snapshot_epoch
"""


def duplicate_rows_report(positions: DataFrame) -> DataFrame:
    """Per poll with a repeated (snapshot_epoch, id): repeated keys, extra rows, exact copies and
    distinct landings.

    Only keys seen twice or more need whole rows compared, and they are a small share of the
    table: keys are counted first (two columns, combined before the shuffle), the rows of the
    repeated keys are picked out with a semi-join, and only those rows are grouped whole.
    """
    keys = positions.groupBy("snapshot_epoch", "id").agg(F.count(F.lit(1)).alias("_rows"))
    per_poll = keys.groupBy("snapshot_epoch").agg(
        F.count_if(F.col("_rows") >= 2).alias("n_repeated_keys"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("n_extra_rows"),
    )
    repeated = keys.where(F.col("_rows") >= 2).select("snapshot_epoch", "id")
    copies = (
        positions.join(repeated, ["snapshot_epoch", "id"], "left_semi")
        .groupBy(*positions.columns)
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("snapshot_epoch")
        .agg((F.sum("_c") - F.count(F.lit(1))).alias("n_exact_copies"))
    )
    landings = (
        positions.groupBy("snapshot_epoch", "ingested_at")
        .agg(F.lit(1).alias("_one"))
        .groupBy("snapshot_epoch")
        .agg(F.count(F.lit(1)).alias("n_distinct_landings"))
    )
    return (
        per_poll.where(F.col("n_repeated_keys") > 0)
        .join(copies, "snapshot_epoch", "left")
        .join(landings, "snapshot_epoch")
        .select(
            "snapshot_epoch",
            "n_repeated_keys",
            "n_extra_rows",
            F.coalesce(F.col("n_exact_copies"), F.lit(0)).cast("bigint").alias("n_exact_copies"),
            "n_distinct_landings",
        )
    )


DUPLICATE_ROWS_REPORT_SQL = """
WITH k AS (SELECT snapshot_epoch, id, count(*) AS c FROM flight_positions GROUP BY ALL),
d AS (SELECT snapshot_epoch, count(*) AS n FROM (SELECT DISTINCT * FROM flight_positions) GROUP BY ALL),
p AS (SELECT snapshot_epoch, count(*) FILTER (WHERE c >= 2) AS n_repeated_keys, sum(c) - count(*) AS n_extra_rows,
             sum(c) AS n_rows FROM k GROUP BY ALL),
l AS (SELECT snapshot_epoch, count(DISTINCT ingested_at) AS n_distinct_landings FROM flight_positions GROUP BY ALL)
SELECT p.snapshot_epoch, p.n_repeated_keys, p.n_extra_rows, p.n_rows - d.n AS n_exact_copies, l.n_distinct_landings
FROM p JOIN d USING (snapshot_epoch) JOIN l USING (snapshot_epoch) WHERE p.n_repeated_keys > 0
"""

# ---------------------------------------------------------------------------------------------
# Row checks


def negative_durations(positions: DataFrame) -> DataFrame:
    """Rows whose arrival precedes departure, with the (negative) duration in hours."""
    return positions.where(
        F.col("departure_time").isNotNull()
        & F.col("arrival_time").isNotNull()
        & (F.col("arrival_time") < F.col("departure_time"))
    ).select(
        "snapshot_epoch",
        "id",
        "departure_time",
        "arrival_time",
        duration_hours(F.col("departure_time"), F.col("arrival_time")).alias("duration_hours"),
    )


NEGATIVE_DURATIONS_SQL = """
SELECT snapshot_epoch, id, departure_time, arrival_time, (arrival_time - departure_time) / 3600.0 AS duration_hours
FROM flight_positions
WHERE departure_time IS NOT NULL AND arrival_time IS NOT NULL AND arrival_time < departure_time
"""

# Position time lag, in seconds, beyond which a row is stale.
STALE_AFTER_SECONDS = 900


def stale_positions(positions: DataFrame, max_lag_seconds: int = STALE_AFTER_SECONDS) -> DataFrame:
    """Rows whose position time lags their poll by more than ``max_lag_seconds``."""
    lag = F.col("snapshot_epoch") - F.col("time")
    return positions.where(lag > max_lag_seconds).select("snapshot_epoch", "id", "time", lag.alias("lag_seconds"))


STALE_POSITIONS_SQL = """
SELECT snapshot_epoch, id, time, snapshot_epoch - time AS lag_seconds FROM flight_positions
WHERE snapshot_epoch - time > 900
"""


def position_failures(positions: DataFrame) -> DataFrame:
    """(snapshot_epoch, id, rule): one row per failing rule of every failing row."""
    checked = q.with_failed_rules(positions)
    return checked.select("snapshot_epoch", "id", F.explode("failed").alias("rule"))


def validate_positions(positions: DataFrame, clean_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write rows passing every rule to ``clean_path`` and (row key, rule) failures to
    ``quarantine_path``, each as a new version; returns both versions. The history is scanned once
    for each: the rules are cheap, and the failures need few columns."""
    checked = q.with_failed_rules(positions)
    clean = write_version(checked.where(F.size("failed") == 0).drop("failed"), clean_path)
    return clean, write_version(position_failures(positions), quarantine_path)


_FAILURES = T.StructType(
    [T.StructField("snapshot_epoch", T.LongType()), T.StructField("id", T.StringType()), T.StructField("rule", T.StringType())]
)


def run_position_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every polled row against range and shape rules; valid rows go to a clean table and
    (poll, flight, rule) failures to a quarantine, which is returned."""
    root = fresh_dir(spark, "position_validation")
    _, failed = validate_positions(tables.positions(spark, data_dir), f"{root}/clean", f"{root}/quarantine")
    return read_version(spark, f"{root}/quarantine", _FAILURES, failed)


POSITION_VALIDATION_SQL = """
WITH r AS (
  SELECT snapshot_epoch, id, unnest([
    CASE WHEN latitude IS NULL OR latitude < -90 OR latitude > 90 THEN 'lat_range' END,
    CASE WHEN longitude IS NULL OR longitude < -180 OR longitude > 180 THEN 'lon_range' END,
    CASE WHEN heading < 0 OR heading > 359 THEN 'heading_range' END,
    CASE WHEN on_ground IS NULL OR on_ground NOT IN (0, 1) THEN 'on_ground_flag' END,
    CASE WHEN altitude < 0 THEN 'altitude_negative' END,
    CASE WHEN time > snapshot_epoch THEN 'time_after_poll' END,
    CASE WHEN NOT regexp_full_match(id, '[0-9a-f]{8}') THEN 'id_format' END]) AS rule
  FROM flight_positions)
SELECT * FROM r WHERE rule IS NOT NULL
"""

# ---------------------------------------------------------------------------------------------
# Codes the directories do not know


def unmatched_airport_codes(positions: DataFrame, dim: DataFrame) -> DataFrame:
    """(role, code, n_rows, n_flights) for route codes with no exactly equal dimension code.

    The dimension's codes are broadcast after a size check, so the anti-join never shuffles the
    flights; only the unmatched rows reach the aggregation.
    """
    known = bounded_broadcast(dim.select(F.col("iata").alias("code")).distinct())
    ends = positions.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("origin").alias("role"), F.col("origin_airport_iata").alias("code")),
                F.struct(F.lit("destination").alias("role"), F.col("destination_airport_iata").alias("code")),
            )
        ).alias("e"),
    ).select("id", "e.role", "e.code")
    unmatched = ends.where(F.col("code").isNotNull()).join(known, "code", "left_anti")
    return unmatched.groupBy("role", "code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_flights")
    )


UNMATCHED_AIRPORT_CODES_SQL = f"""
WITH dim AS ({AIRPORT_DIMENSION_SQL}),
e AS (SELECT 'origin' AS role, origin_airport_iata AS code, id FROM flight_positions
      UNION ALL SELECT 'destination', destination_airport_iata, id FROM flight_positions)
SELECT role, code, count(*) AS n_rows, count(DISTINCT id) AS n_flights FROM e
WHERE code IS NOT NULL AND code NOT IN (SELECT iata FROM dim) GROUP BY ALL
"""


def unmatched_airline_codes(positions: DataFrame, airlines: DataFrame) -> DataFrame:
    """(airline_iata, n_rows, n_flights) for codes no directory entry lists as its IATA code."""
    known = bounded_broadcast(
        airlines.select(F.col("code.iata").alias("airline_iata")).where(F.col("airline_iata").isNotNull()).distinct()
    )
    rows = positions.where(F.col("airline_iata").isNotNull()).join(known, "airline_iata", "left_anti")
    return rows.groupBy("airline_iata").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_flights"))


UNMATCHED_AIRLINE_CODES_SQL = """
SELECT airline_iata, count(*) AS n_rows, count(DISTINCT id) AS n_flights FROM flight_positions
WHERE airline_iata IS NOT NULL
  AND airline_iata NOT IN (SELECT code.iata FROM airlines WHERE code.iata IS NOT NULL)
GROUP BY ALL
"""


def airport_code_conflicts(airports_raw: DataFrame) -> DataFrame:
    """(iata, n_airports, airport_ids) for codes carried by two or more airports.

    The airport file has a fixed size, so each code's list of ids is small.
    """
    return (
        airports_with_code(airports_raw)
        .groupBy("iata")
        .agg(F.count(F.lit(1)).alias("n_airports"), F.sort_array(F.collect_list("airport_id")).alias("airport_ids"))
        .where(F.col("n_airports") >= 2)
    )


AIRPORT_CODE_CONFLICTS_SQL = r"""
SELECT iata, count(*) AS n_airports, list_sort(list(airport_id)) AS airport_ids FROM airports_raw
WHERE iata IS NOT NULL AND iata <> '\N' GROUP BY iata HAVING count(*) >= 2
"""


def country_continent_gaps(airports_raw: DataFrame, country_continents: DataFrame) -> DataFrame:
    """(country, n_airports, n_with_code) for airport countries the continent lookup lacks."""
    known = bounded_broadcast(country_continents.select("country"))
    rows = airports_raw.where(F.col("country").isNotNull()).join(known, "country", "left_anti")
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_airports"),
        F.count_if(F.col("iata") != F.lit(MISSING_CODE)).alias("n_with_code"),
    )


COUNTRY_CONTINENT_GAPS_SQL = r"""
SELECT country, count(*) AS n_airports, count(*) FILTER (WHERE iata <> '\N') AS n_with_code
FROM airports_raw WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM country_continents)
GROUP BY country
"""

# ---------------------------------------------------------------------------------------------
# Positional slices


def flight_slice(poll_rows: DataFrame, start: int = 400, end: int = 450) -> DataFrame:
    """(position, id, snapshot_epoch) for rows ``start``..``end - 1`` of the poll in id order.

    The limit is applied first (TakeOrderedAndProject keeps ``end`` rows per task), so the
    numbering window only sees ``end`` rows.
    """
    if end <= start:
        return poll_rows.sparkSession.createDataFrame([], "position bigint, id string, snapshot_epoch bigint")
    head = poll_rows.select("id", "snapshot_epoch").orderBy("id").limit(end)
    numbered = head.withColumn("position", (F.row_number().over(Window.orderBy("id")) - 1).cast("bigint"))
    return numbered.where(F.col("position") >= start).select("position", "id", "snapshot_epoch")


def run_flight_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_slice(newest_poll(tables.positions(spark, data_dir)))


FLIGHT_SLICE_SQL = """
WITH p AS (SELECT id, snapshot_epoch FROM flight_positions
           WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM flight_positions)),
n AS (SELECT row_number() OVER (ORDER BY id) - 1 AS position, id, snapshot_epoch FROM p)
SELECT position, id, snapshot_epoch FROM n WHERE position >= 400 AND position < 450
"""

# ---------------------------------------------------------------------------------------------
# Jobs


def run_negative_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_durations(tables.positions(spark, data_dir))


def run_stale_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_positions(tables.positions(spark, data_dir))


def run_unmatched_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_airport_codes(tables.positions(spark, data_dir), dimension(spark, data_dir))


def run_unmatched_airline_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_airline_codes(tables.positions(spark, data_dir), tables.airlines(spark, data_dir))


def run_airport_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_code_conflicts(tables.airports_raw(spark, data_dir))


def run_country_continent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_continent_gaps(tables.airports_raw(spark, data_dir), tables.country_continents(spark, data_dir))


def run_late_poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_poll_report(tables.positions(spark, data_dir))


def run_duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows_report(tables.positions(spark, data_dir))
