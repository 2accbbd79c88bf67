"""Whole-history reports over every poll.

Flights recur in every poll that sees them, so "distinct flights" means distinct ``id``. Counts
of distinct values are either left to Catalyst's distinct-aggregate rewrite (which
pre-aggregates on the value before the shuffle on the group key), or written as two explicit
stages: first per (group, id), then per group. Either way a hot key such as one airline holding
a tenth of all rows is spread over many tasks by the first stage, and the second stage only sees
partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions import flight_phase, haversine_km, local_date, local_hour, partition_keys
from flightdeck.operators.dimensions import with_airline_names, with_route
from flightdeck.operators.ranking import ranked_globally, top_per_group
from flightdeck.plans.common import AIRPORT_DIMENSION_SQL, dimension
from flightdeck.sources import tables

# Paris calendar date of a poll in the DuckDB reference SQL.
PARIS_DAY_SQL = "(to_timestamp(snapshot_epoch) AT TIME ZONE 'Europe/Paris')::DATE"

# Continents of the country lookup, as output columns of the pivot, plus the fallback label.
CONTINENT_COLUMNS = (
    ("Africa", "africa"),
    ("Antarctica", "antarctica"),
    ("Asia", "asia"),
    ("Europe", "europe"),
    ("North America", "north_america"),
    ("Oceania", "oceania"),
    ("South America", "south_america"),
    ("Unknown", "unknown"),
)

def _airborne():
    """1 for an airborne row, 0 on the ground, NULL when the flag is unknown."""
    return (F.col("on_ground") == 0).cast("int")


# ---------------------------------------------------------------------------------------------
# Traffic per day and per poll


def daily_flights_per_airline(positions: DataFrame) -> DataFrame:
    """(day, airline_iata, n_flights, n_rows, n_airborne_flights) per Paris day and code."""
    per_flight = (
        positions.where(F.col("airline_iata").isNotNull())
        .groupBy(local_date(F.col("snapshot_epoch")).alias("day"), "airline_iata", "id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(_airborne()).alias("airborne"))
    )
    return per_flight.groupBy("day", "airline_iata").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum("rows").alias("n_rows"),
        F.sum(F.coalesce(F.col("airborne"), F.lit(0))).cast("bigint").alias("n_airborne_flights"),
    )


DAILY_FLIGHTS_PER_AIRLINE_SQL = f"""
SELECT {PARIS_DAY_SQL} AS day, airline_iata, count(DISTINCT id) AS n_flights, count(*) AS n_rows,
       count(DISTINCT CASE WHEN on_ground = 0 THEN id END) AS n_airborne_flights
FROM flight_positions WHERE airline_iata IS NOT NULL GROUP BY ALL
"""


def poll_traffic_series(positions: DataFrame) -> DataFrame:
    """Size and make-up of every poll."""
    per_flight = positions.groupBy("snapshot_epoch", "id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_airborne()).alias("airborne"),
        F.count("airline_iata").alias("with_airline"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    return per_flight.groupBy("snapshot_epoch").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_flights"),
        F.coalesce(F.sum("airborne"), F.lit(0)).cast("bigint").alias("n_airborne"),
        F.sum("with_airline").alias("n_with_airline"),
        F.min("first").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
    )


POLL_TRAFFIC_SERIES_SQL = """
SELECT snapshot_epoch, count(*) AS n_rows, count(DISTINCT id) AS n_flights,
       count(*) FILTER (WHERE on_ground = 0) AS n_airborne,
       count(airline_iata) AS n_with_airline,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM flight_positions GROUP BY snapshot_epoch
"""


def hourly_airborne_profile(positions: DataFrame) -> DataFrame:
    """(hour, n_polls, avg_airborne, max_airborne): airborne aircraft per poll by Paris hour."""
    per_poll = positions.groupBy("snapshot_epoch").agg(
        F.coalesce(F.sum(_airborne()), F.lit(0)).cast("bigint").alias("airborne")
    )
    return per_poll.groupBy(local_hour(F.col("snapshot_epoch")).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.avg("airborne").alias("avg_airborne"),
        F.max("airborne").alias("max_airborne"),
    )


HOURLY_AIRBORNE_PROFILE_SQL = """
WITH p AS (SELECT snapshot_epoch, count(*) FILTER (WHERE on_ground = 0) AS airborne
           FROM flight_positions GROUP BY snapshot_epoch)
SELECT CAST(hour(to_timestamp(snapshot_epoch) AT TIME ZONE 'Europe/Paris') AS INTEGER) AS hour,
       count(*) AS n_polls, avg(airborne) AS avg_airborne, max(airborne) AS max_airborne
FROM p GROUP BY ALL
"""


def flight_phase_mix(positions: DataFrame) -> DataFrame:
    """(snapshot_epoch, phase, n_rows): aircraft per flight phase in every poll."""
    return positions.groupBy(
        "snapshot_epoch", flight_phase(F.col("on_ground"), F.col("vertical_speed")).alias("phase")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


FLIGHT_PHASE_MIX_SQL = """
SELECT snapshot_epoch,
       CASE WHEN on_ground IS NULL THEN 'unknown' WHEN on_ground = 1 THEN 'ground'
            WHEN vertical_speed > 256 THEN 'climb' WHEN vertical_speed < -256 THEN 'descent'
            ELSE 'cruise' END AS phase,
       count(*) AS n_rows
FROM flight_positions GROUP BY ALL
"""


def snapshot_partition_keys(positions: DataFrame, zone: str = "Europe/Paris") -> DataFrame:
    """Folder keys and file stamp of every poll in ``zone``, with its row count."""
    per_poll = positions.groupBy("snapshot_epoch").agg(F.count(F.lit(1)).alias("n_rows"))
    keys = partition_keys(F.col("snapshot_epoch"), zone)
    return per_poll.select("snapshot_epoch", *[c.alias(n) for n, c in keys.items()], "n_rows")


SNAPSHOT_PARTITION_KEYS_SQL = """
WITH p AS (SELECT snapshot_epoch, count(*) AS n_rows, to_timestamp(snapshot_epoch) AT TIME ZONE 'Europe/Paris' AS t
           FROM flight_positions GROUP BY snapshot_epoch)
SELECT snapshot_epoch, CAST(year(t) AS INTEGER) AS tech_year, strftime(t, '%Y-%m') AS tech_month,
       t::DATE AS tech_day, strftime(t, '%Y%m%d_%H%M%S') AS stamp, n_rows
FROM p
"""


def top_airline_per_poll(positions: DataFrame, airlines: DataFrame) -> DataFrame:
    """(snapshot_epoch, name, nb_vols): the top airborne airline of every poll."""
    active = positions.where((F.col("on_ground") == 0) & F.col("airline_iata").isNotNull())
    counts = (
        with_airline_names(active, airlines)
        .groupBy("snapshot_epoch", "name")
        .agg(F.count(F.lit(1)).alias("nb_vols"))
    )
    best = top_per_group(counts, ["snapshot_epoch"], [F.col("nb_vols").desc(), F.col("name").asc_nulls_last()], 1)
    return best.select("snapshot_epoch", "name", "nb_vols")


TOP_AIRLINE_PER_POLL_SQL = """
WITH c AS (
  SELECT f.snapshot_epoch, l.name, count(*) AS nb_vols
  FROM flight_positions f LEFT JOIN airlines l ON f.airline_iata = l.code.iata
  WHERE f.on_ground = 0 AND f.airline_iata IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_epoch ORDER BY nb_vols DESC, name ASC NULLS LAST) AS rn FROM c)
SELECT snapshot_epoch, name, nb_vols FROM r WHERE rn = 1
"""

# ---------------------------------------------------------------------------------------------
# Flights, aircraft and fleets


def flight_sessions(positions: DataFrame) -> DataFrame:
    """One summary row per flight id across all polls that saw it.

    The route and airline come from the row of the greatest snapshot_epoch, then the greatest
    ingested_at. Stage one reduces each (id, poll) to one row, combining copies before its
    shuffle (a key repeated in a large share of the rows shrinks map-side); stage two reduces
    each id, which has at most one row per poll by then.
    """
    latest_of_poll = F.max_by(
        F.struct("airline_iata", "origin_airport_iata", "destination_airport_iata"), F.col("ingested_at")
    )
    per_poll = positions.groupBy("id", "snapshot_epoch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("altitude").alias("alt"),
        F.max(_airborne()).alias("airborne"),
        F.max("ingested_at").alias("ing"),
        latest_of_poll.alias("v"),
    )
    per_id = per_poll.groupBy("id").agg(
        F.min("snapshot_epoch").alias("first_seen"),
        F.max("snapshot_epoch").alias("last_seen"),
        F.count(F.lit(1)).alias("n_polls"),
        F.sum("rows").alias("n_rows"),
        F.max("alt").alias("max_altitude"),
        (F.coalesce(F.max("airborne"), F.lit(0)) == 1).alias("ever_airborne"),
        F.max_by(F.col("v"), F.struct("snapshot_epoch", "ing")).alias("v"),
    )
    return per_id.select(
        "id",
        "first_seen",
        "last_seen",
        "n_polls",
        "n_rows",
        "max_altitude",
        "ever_airborne",
        F.col("v.airline_iata").alias("airline_iata"),
        F.col("v.origin_airport_iata").alias("origin_airport_iata"),
        F.col("v.destination_airport_iata").alias("destination_airport_iata"),
    )


FLIGHT_SESSIONS_SQL = """
SELECT id, min(snapshot_epoch) AS first_seen, max(snapshot_epoch) AS last_seen,
       count(DISTINCT snapshot_epoch) AS n_polls, count(*) AS n_rows, max(altitude) AS max_altitude,
       coalesce(bool_or(on_ground = 0), false) AS ever_airborne,
       arg_max(airline_iata, (snapshot_epoch, ingested_at)) AS airline_iata,
       arg_max(origin_airport_iata, (snapshot_epoch, ingested_at)) AS origin_airport_iata,
       arg_max(destination_airport_iata, (snapshot_epoch, ingested_at)) AS destination_airport_iata
FROM flight_positions GROUP BY id
"""


def aircraft_daily_utilization(positions: DataFrame) -> DataFrame:
    """(registration, day, n_flights, n_polls, n_airborne_polls) per aircraft and Paris day.

    Both branches reduce rows map-side before their first shuffle (per poll and per flight), so
    an aircraft seen in a large share of the rows is combined before it reaches one task.
    """
    rows = (
        positions.where(F.col("registration").isNotNull() & (F.col("registration") != ""))
        .select("registration", local_date(F.col("snapshot_epoch")).alias("day"), "snapshot_epoch", "id", "on_ground")
    )
    polls = (
        rows.groupBy("registration", "day", "snapshot_epoch")
        .agg(F.max(_airborne()).alias("airborne"))
        .groupBy("registration", "day")
        .agg(
            F.count(F.lit(1)).alias("n_polls"),
            F.coalesce(F.sum("airborne"), F.lit(0)).cast("bigint").alias("n_airborne_polls"),
        )
    )
    flights = (
        rows.groupBy("registration", "day", "id")
        .agg(F.lit(1).alias("_one"))
        .groupBy("registration", "day")
        .agg(F.count(F.lit(1)).alias("n_flights"))
    )
    return flights.join(polls, ["registration", "day"]).select(
        "registration", "day", "n_flights", "n_polls", "n_airborne_polls"
    )


AIRCRAFT_DAILY_UTILIZATION_SQL = f"""
SELECT registration, {PARIS_DAY_SQL} AS day, count(DISTINCT id) AS n_flights,
       count(DISTINCT snapshot_epoch) AS n_polls,
       count(DISTINCT CASE WHEN on_ground = 0 THEN snapshot_epoch END) AS n_airborne_polls
FROM flight_positions WHERE registration IS NOT NULL AND registration <> '' GROUP BY ALL
"""


def airline_fleet_size(positions: DataFrame) -> DataFrame:
    """Distinct aircraft, registrations, flights and types per airline code.

    A flight repeats in many polls, so its equal rows are joined to one before the distinct counts
    multiply them.
    """
    return (
        positions.where(F.col("airline_iata").isNotNull())
        .select("airline_iata", "icao_24bit", "registration", "id", "aircraft_code").distinct()
        .groupBy("airline_iata")
        .agg(
            F.countDistinct(F.when(F.col("icao_24bit") != "", F.col("icao_24bit"))).alias("n_aircraft"),
            F.countDistinct(F.when(F.col("registration") != "", F.col("registration"))).alias("n_registrations"),
            F.countDistinct("id").alias("n_flights"),
            F.countDistinct("aircraft_code").alias("n_types"),
        )
    )


AIRLINE_FLEET_SIZE_SQL = """
SELECT airline_iata,
       count(DISTINCT CASE WHEN icao_24bit <> '' THEN icao_24bit END) AS n_aircraft,
       count(DISTINCT CASE WHEN registration <> '' THEN registration END) AS n_registrations,
       count(DISTINCT id) AS n_flights, count(DISTINCT aircraft_code) AS n_types
FROM flight_positions WHERE airline_iata IS NOT NULL GROUP BY airline_iata
"""

# ---------------------------------------------------------------------------------------------
# Airports and routes


def busiest_airports(positions: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` airport codes by distinct departing plus arriving flights."""
    deps = (
        positions.where(F.col("origin_airport_iata").isNotNull())
        .select(F.col("origin_airport_iata").alias("airport_iata"), "id")
        .distinct()
        .groupBy("airport_iata")
        .agg(F.count(F.lit(1)).alias("n_departures"))
    )
    arrs = (
        positions.where(F.col("destination_airport_iata").isNotNull())
        .select(F.col("destination_airport_iata").alias("airport_iata"), "id")
        .distinct()
        .groupBy("airport_iata")
        .agg(F.count(F.lit(1)).alias("n_arrivals"))
    )
    both = deps.join(arrs, "airport_iata", "full").select(
        "airport_iata",
        F.coalesce("n_departures", F.lit(0)).alias("n_departures"),
        F.coalesce("n_arrivals", F.lit(0)).alias("n_arrivals"),
    )
    both = both.withColumn("n_flights", F.col("n_departures") + F.col("n_arrivals"))
    return ranked_globally(both, [F.col("n_flights").desc(), F.col("airport_iata").asc()], k)


BUSIEST_AIRPORTS_SQL = """
WITH d AS (SELECT origin_airport_iata AS c, count(DISTINCT id) AS n FROM flight_positions
           WHERE origin_airport_iata IS NOT NULL GROUP BY 1),
     a AS (SELECT destination_airport_iata AS c, count(DISTINCT id) AS n FROM flight_positions
           WHERE destination_airport_iata IS NOT NULL GROUP BY 1),
     b AS (SELECT coalesce(d.c, a.c) AS airport_iata, coalesce(d.n, 0) AS n_departures,
                  coalesce(a.n, 0) AS n_arrivals FROM d FULL JOIN a ON d.c = a.c)
SELECT *, n_departures + n_arrivals AS n_flights,
       CAST(row_number() OVER (ORDER BY n_departures + n_arrivals DESC, airport_iata) AS INTEGER) AS rank
FROM b ORDER BY rank LIMIT 20
"""


def pair_distances(pairs: DataFrame, dim: DataFrame) -> DataFrame:
    """(origin_airport_iata, destination_airport_iata, distance_km) for distinct code pairs.

    Uses the smallest distance over every listing of a shared code; NULL when an end is unknown.
    """
    routed = with_route(pairs, dim, how="left")
    dist = haversine_km(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon"))
    return routed.groupBy("origin_airport_iata", "destination_airport_iata").agg(F.min(dist).alias("distance_km"))


def top_routes(positions: DataFrame, dim: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` directed airport pairs flown by the most distinct flights, with their distance."""
    counts = (
        positions.where(F.col("origin_airport_iata").isNotNull() & F.col("destination_airport_iata").isNotNull())
        .groupBy("origin_airport_iata", "destination_airport_iata")
        .agg(F.countDistinct("id").alias("n_flights"))
    )
    head = ranked_globally(
        counts,
        [F.col("n_flights").desc(), F.col("origin_airport_iata").asc(), F.col("destination_airport_iata").asc()],
        k,
    )
    dist = pair_distances(head.select("origin_airport_iata", "destination_airport_iata"), dim)
    return head.join(dist, ["origin_airport_iata", "destination_airport_iata"], "left").select(
        "origin_airport_iata", "destination_airport_iata", "n_flights", "rank", "distance_km"
    )


_PAIR_DISTANCE_SQL = f"""
dim AS ({AIRPORT_DIMENSION_SQL}),
pd AS (
  SELECT p.o, p.d, min(2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END))) AS distance_km
  FROM (SELECT p.o, p.d,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2) AS h
        FROM pairs p LEFT JOIN dim a ON p.o = a.iata LEFT JOIN dim b ON p.d = b.iata) p
  GROUP BY p.o, p.d)
"""

TOP_ROUTES_SQL = f"""
WITH c AS (SELECT origin_airport_iata AS o, destination_airport_iata AS d, count(DISTINCT id) AS n_flights
           FROM flight_positions WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
           GROUP BY 1, 2),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY n_flights DESC, o, d) AS INTEGER) AS rank FROM c
        ORDER BY rank LIMIT 20),
pairs AS (SELECT o, d FROM top), {_PAIR_DISTANCE_SQL}
SELECT top.o AS origin_airport_iata, top.d AS destination_airport_iata, n_flights, rank, pd.distance_km
FROM top JOIN pd ON top.o = pd.o AND top.d = pd.d
"""


def longest_routes_per_airline(positions: DataFrame, dim: DataFrame, k: int = 3) -> DataFrame:
    """Each airline code's ``k`` longest distinct routes with a known distance."""
    routes = (
        positions.where(
            F.col("airline_iata").isNotNull()
            & F.col("origin_airport_iata").isNotNull()
            & F.col("destination_airport_iata").isNotNull()
        )
        .groupBy("airline_iata", "origin_airport_iata", "destination_airport_iata")
        .agg(F.countDistinct("id").alias("n_flights"))
    )
    dist = pair_distances(routes.select("origin_airport_iata", "destination_airport_iata").distinct(), dim)
    known = routes.join(dist, ["origin_airport_iata", "destination_airport_iata"]).where(
        F.col("distance_km").isNotNull()
    )
    order = [F.col("distance_km").desc(), F.col("origin_airport_iata").asc(), F.col("destination_airport_iata").asc()]
    return top_per_group(known, ["airline_iata"], order, k).select(
        "airline_iata", "origin_airport_iata", "destination_airport_iata", "distance_km", "n_flights", "rank"
    )


LONGEST_ROUTES_PER_AIRLINE_SQL = f"""
WITH r AS (SELECT airline_iata, origin_airport_iata AS o, destination_airport_iata AS d, count(DISTINCT id) AS n_flights
           FROM flight_positions
           WHERE airline_iata IS NOT NULL AND origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
           GROUP BY 1, 2, 3),
pairs AS (SELECT DISTINCT o, d FROM r), {_PAIR_DISTANCE_SQL},
k AS (SELECT r.*, pd.distance_km,
             row_number() OVER (PARTITION BY airline_iata ORDER BY pd.distance_km DESC, r.o, r.d) AS rank
      FROM r JOIN pd ON r.o = pd.o AND r.d = pd.d WHERE pd.distance_km IS NOT NULL)
SELECT airline_iata, o AS origin_airport_iata, d AS destination_airport_iata, distance_km, n_flights,
       CAST(rank AS INTEGER) AS rank
FROM k WHERE rank <= 3
"""


def continent_pair_matrix(positions: DataFrame, dim: DataFrame) -> DataFrame:
    """(continent_origin, continent_destination, n_flights, n_rows) over rows with both ends known."""
    routed = with_route(positions.select("id", "origin_airport_iata", "destination_airport_iata"), dim, how="inner")
    return routed.groupBy("continent_origin", "continent_destination").agg(
        F.countDistinct("id").alias("n_flights"), F.count(F.lit(1)).alias("n_rows")
    )


CONTINENT_PAIR_MATRIX_SQL = f"""
WITH dim AS ({AIRPORT_DIMENSION_SQL})
SELECT o.continent AS continent_origin, d.continent AS continent_destination,
       count(DISTINCT f.id) AS n_flights, count(*) AS n_rows
FROM flight_positions f JOIN dim o ON f.origin_airport_iata = o.iata
JOIN dim d ON f.destination_airport_iata = d.iata GROUP BY ALL
"""


def airline_continent_pivot(positions: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct flights per airline code with one column per origin continent, plus the total.

    Stage one reduces each (airline, flight) to one flag per continent; stage two sums the flags,
    so the total counts a flight once even when its code resolves to two continents.
    """
    rows = positions.where(F.col("airline_iata").isNotNull()).select("airline_iata", "id", "origin_airport_iata")
    routed = with_route(rows, dim, how="inner", ends=("origin",))
    per_flight = routed.groupBy("airline_iata", "id").agg(
        *[F.max((F.col("continent_origin") == F.lit(c)).cast("int")).alias(n) for c, n in CONTINENT_COLUMNS]
    )
    return per_flight.groupBy("airline_iata").agg(
        *[F.sum(n).cast("bigint").alias(n) for _, n in CONTINENT_COLUMNS],
        F.count(F.lit(1)).alias("total"),
    )


AIRLINE_CONTINENT_PIVOT_SQL = f"""
WITH dim AS ({AIRPORT_DIMENSION_SQL}),
r AS (SELECT f.airline_iata, f.id, o.continent FROM flight_positions f JOIN dim o ON f.origin_airport_iata = o.iata
      WHERE f.airline_iata IS NOT NULL)
SELECT airline_iata,
""" + ",\n".join(
    f"       count(DISTINCT CASE WHEN continent = '{c}' THEN id END) AS {n}" for c, n in CONTINENT_COLUMNS
) + """,
       count(DISTINCT id) AS total
FROM r GROUP BY airline_iata
"""


def daily_regional_share(positions: DataFrame, dim: DataFrame) -> DataFrame:
    """(day, continent_origin, n_flights, n_regional, share) over rows with both ends known."""
    rows = positions.select("snapshot_epoch", "id", "origin_airport_iata", "destination_airport_iata")
    routed = with_route(rows, dim, how="inner")
    per_flight = routed.groupBy(
        local_date(F.col("snapshot_epoch")).alias("day"), "continent_origin", "id"
    ).agg(F.max((F.col("continent_destination") == F.col("continent_origin")).cast("int")).alias("regional"))
    return (
        per_flight.groupBy("day", "continent_origin")
        .agg(F.count(F.lit(1)).alias("n_flights"), F.sum("regional").cast("bigint").alias("n_regional"))
        .withColumn("share", F.col("n_regional") / F.col("n_flights"))
    )


DAILY_REGIONAL_SHARE_SQL = f"""
WITH dim AS ({AIRPORT_DIMENSION_SQL}),
r AS (SELECT {PARIS_DAY_SQL} AS day, o.continent AS continent_origin, f.id,
             max(CASE WHEN d.continent = o.continent THEN 1 ELSE 0 END) AS regional
      FROM flight_positions f JOIN dim o ON f.origin_airport_iata = o.iata
      JOIN dim d ON f.destination_airport_iata = d.iata GROUP BY ALL)
SELECT day, continent_origin, count(*) AS n_flights, sum(regional)::BIGINT AS n_regional,
       sum(regional) / count(*) AS share
FROM r GROUP BY ALL
"""


def origin_country_daily_traffic(positions: DataFrame, dim: DataFrame) -> DataFrame:
    """(day, country, n_flights, n_airlines): departing flights per origin country and Paris day."""
    rows = positions.select("snapshot_epoch", "id", "airline_iata", "origin_airport_iata")
    routed = with_route(rows, dim, how="inner", ends=("origin",))
    return routed.groupBy(
        local_date(F.col("snapshot_epoch")).alias("day"), F.col("origin_country").alias("country")
    ).agg(F.countDistinct("id").alias("n_flights"), F.countDistinct("airline_iata").alias("n_airlines"))


ORIGIN_COUNTRY_DAILY_TRAFFIC_SQL = f"""
WITH dim AS ({AIRPORT_DIMENSION_SQL})
SELECT {PARIS_DAY_SQL} AS day, o.country, count(DISTINCT f.id) AS n_flights,
       count(DISTINCT f.airline_iata) AS n_airlines
FROM flight_positions f JOIN dim o ON f.origin_airport_iata = o.iata GROUP BY ALL
"""

# ---------------------------------------------------------------------------------------------
# Jobs of (spark, data_dir)


def run_daily_flights_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_flights_per_airline(tables.positions(spark, data_dir))


def run_poll_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_traffic_series(tables.positions(spark, data_dir))


def run_hourly_airborne_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_airborne_profile(tables.positions(spark, data_dir))


def run_flight_phase_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_phase_mix(tables.positions(spark, data_dir))


def run_snapshot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_partition_keys(tables.positions(spark, data_dir))


def run_top_airline_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_airline_per_poll(tables.positions(spark, data_dir), tables.airlines(spark, data_dir))


def run_flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_sessions(tables.positions(spark, data_dir))


def run_aircraft_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft_daily_utilization(tables.positions(spark, data_dir))


def run_airline_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_fleet_size(tables.positions(spark, data_dir))


def run_busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_airports(tables.positions(spark, data_dir))


def run_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_routes(tables.positions(spark, data_dir), dimension(spark, data_dir))


def run_longest_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_routes_per_airline(tables.positions(spark, data_dir), dimension(spark, data_dir))


def run_continent_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return continent_pair_matrix(tables.positions(spark, data_dir), dimension(spark, data_dir))


def run_airline_continent_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_continent_pivot(tables.positions(spark, data_dir), dimension(spark, data_dir))


def run_daily_regional_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_regional_share(tables.positions(spark, data_dir), dimension(spark, data_dir))


def run_origin_country_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return origin_country_daily_traffic(tables.positions(spark, data_dir), dimension(spark, data_dir))


def airport_daily_movements(positions: DataFrame) -> DataFrame:
    """(airport_iata, day, n_departures, n_arrivals, n_movements) per airport code and Paris day.

    A flight counts once as a departure of its origin code and once as an arrival of its
    destination code on each Paris day it was polled. Both ends are stacked with one scan and
    reduced to distinct (code, day, id, end) before the per-airport counts.
    """
    ends = positions.select(
        local_date(F.col("snapshot_epoch")).alias("day"),
        "id",
        F.explode(
            F.array(
                F.struct(F.col("origin_airport_iata").alias("code"), F.lit(1).alias("dep")),
                F.struct(F.col("destination_airport_iata").alias("code"), F.lit(0).alias("dep")),
            )
        ).alias("e"),
    ).where(F.col("e.code").isNotNull())
    distinct_ends = ends.select(F.col("e.code").alias("airport_iata"), "day", "id", F.col("e.dep").alias("dep")).distinct()
    return (
        distinct_ends.groupBy("airport_iata", "day")
        .agg(F.sum("dep").cast("bigint").alias("n_departures"), F.sum(1 - F.col("dep")).cast("bigint").alias("n_arrivals"))
        .withColumn("n_movements", F.col("n_departures") + F.col("n_arrivals"))
    )


AIRPORT_DAILY_MOVEMENTS_SQL = f"""
WITH e AS (SELECT {PARIS_DAY_SQL} AS day, id, origin_airport_iata AS code, 1 AS dep FROM flight_positions
           WHERE origin_airport_iata IS NOT NULL
           UNION ALL
           SELECT {PARIS_DAY_SQL}, id, destination_airport_iata, 0 FROM flight_positions
           WHERE destination_airport_iata IS NOT NULL),
d AS (SELECT DISTINCT code, day, id, dep FROM e)
SELECT code AS airport_iata, day, sum(dep)::BIGINT AS n_departures, sum(1 - dep)::BIGINT AS n_arrivals,
       count(*) AS n_movements
FROM d GROUP BY ALL
"""


def run_airport_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_daily_movements(tables.positions(spark, data_dir))


# Polls on each side that a poll is compared with, and the share of their mean below which a
# poll counts as partial.
NEIGHBOUR_POLLS = 3
PARTIAL_SHARE = 0.5


def poll_coverage_gaps(positions: DataFrame, neighbours: int = NEIGHBOUR_POLLS, share: float = PARTIAL_SHARE) -> DataFrame:
    """(snapshot_epoch, n_flights, neighbour_mean, ratio, partial) for every poll.

    ``neighbour_mean`` is the mean distinct-flight count of up to ``neighbours`` polls on each
    side (the poll itself left out); ``partial`` flags a poll below ``share`` of it, a sign of a
    feed landing cut short. Counts are reduced per (poll, flight) before the poll shuffle; the
    window then runs over one row per poll.
    """
    per_poll = (
        positions.groupBy("snapshot_epoch", "id")
        .agg(F.lit(1).alias("_one"))
        .groupBy("snapshot_epoch")
        .agg(F.count(F.lit(1)).alias("n_flights"))
    )
    w = Window.orderBy("snapshot_epoch").rowsBetween(-neighbours, neighbours)
    total = F.sum("n_flights").over(w) - F.col("n_flights")
    count = F.count(F.lit(1)).over(w) - 1
    mean = F.when(count > 0, total / count)
    return (
        per_poll.withColumn("neighbour_mean", mean)
        .withColumn("ratio", F.col("n_flights") / F.col("neighbour_mean"))
        .withColumn("partial", F.coalesce(F.col("ratio") < F.lit(share), F.lit(False)))
    )


POLL_COVERAGE_GAPS_SQL = """
WITH p AS (SELECT snapshot_epoch, count(DISTINCT id) AS n_flights FROM flight_positions GROUP BY 1),
w AS (SELECT snapshot_epoch, n_flights,
             sum(n_flights) OVER (ORDER BY snapshot_epoch ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) - n_flights AS t,
             count(*) OVER (ORDER BY snapshot_epoch ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) - 1 AS c
      FROM p)
SELECT snapshot_epoch, n_flights, CASE WHEN c > 0 THEN t / c END AS neighbour_mean,
       n_flights / (CASE WHEN c > 0 THEN t / c END) AS ratio,
       coalesce(n_flights / (CASE WHEN c > 0 THEN t / c END) < 0.5, false) AS partial
FROM w
"""


def run_poll_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_coverage_gaps(tables.positions(spark, data_dir))
