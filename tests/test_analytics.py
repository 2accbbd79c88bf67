"""Estimates against exact answers, and the nearest-airport search against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from flightdeck import schemas
from flightdeck.operators.spatial import nearest_airports
from flightdeck.plans import analytics
from flightdeck.plans.common import AIRPORT_DIMENSION_SQL, dimension
from flightdeck.sources import tables
from tests.conftest import duck


def test_distinct_aircraft_within_tolerance(spark, odd_dir):
    got = dict(analytics.run_approx_distinct_aircraft(spark, odd_dir).collect())
    exact = dict(duck(odd_dir).execute(
        "SELECT airline_iata, count(DISTINCT icao_24bit) FROM flight_positions WHERE airline_iata IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= (2 if n < 40 else 0.05 * n), (code, got[code], n)


def test_duration_quantiles_rank_error(spark, odd_dir):
    got = {r[0]: r[1:] for r in analytics.run_approx_duration_quantiles(spark, odd_dir).collect()}
    con = duck(odd_dir)
    rows = con.execute(f"""
        WITH dim AS ({AIRPORT_DIMENSION_SQL})
        SELECT o.continent, (f.arrival_time - f.departure_time) / 3600.0 FROM flight_positions f
        JOIN dim o ON f.origin_airport_iata = o.iata
        WHERE f.departure_time IS NOT NULL AND f.arrival_time IS NOT NULL""").fetchall()
    by = {}
    for c, d in rows:
        by.setdefault(c, []).append(d)
    assert set(by) == set(got)
    for c, values in by.items():
        values.sort()
        n = len(values)
        assert got[c][0] == n
        for q, est in zip((0.5, 0.9, 0.99), got[c][1:]):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (c, q, est)
            assert min(abs(r - want_rank) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_threshold(spark, small_dir):
    got = dict(analytics.run_approx_heavy_hitter_airlines(spark, small_dir).collect())
    pos = tables.positions(spark, small_dir)
    n = pos.count()
    exact = dict(pos.groupBy("airline_iata").count().collect())
    for code, c in exact.items():
        if code is not None and c >= 0.011 * n:
            assert code in got
        if code in got:
            assert c >= 0.009 * n and abs(got[code] - c) <= 0.001 * n


def _brute_nearest(points, airports):
    out = {}
    for key, lat, lon in points:
        best = None
        for iata, alat, alon, country in airports:
            p1, p2 = math.radians(lat), math.radians(alat)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(alon - lon) / 2) ** 2
            d = 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))
            cand = (d, iata, alat, alon)
            if best is None or cand < best[0]:
                best = (cand, country)
        out[key] = (best[0][1], best[0][0])
    return out


def test_nearest_airport_matches_brute_force(spark, small_dir):
    # Made-up positions: near airports, mid-ocean, near both poles and across the date line.
    rng = random.Random(7)
    dim = dimension(spark, small_dir)
    airports = [tuple(r) for r in dim.select("iata", "latitude", "longitude", "country").collect()]
    pts = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(150)]
    pts += [(1000, 89.99, 10.0), (1001, -89.99, -170.0), (1002, 0.0, 179.999), (1003, 0.0, -179.999)]
    pts += [(3000 + i, rng.uniform(-60, 60), rng.choice([-1, 1]) * rng.uniform(170, 180)) for i in range(40)]
    pts += [(2000 + i, a[1] + 0.01, a[2] - 0.01) for i, a in enumerate(airports[:20])]
    df = spark.createDataFrame(pts, "k long, latitude double, longitude double")
    got = {r.k: (r.airport_iata, r.distance_km) for r in nearest_airports(df, dim, "k").collect()}
    want = _brute_nearest(pts, airports)
    assert set(got) == set(want)
    for k, (iata, d) in want.items():
        assert math.isclose(got[k][1], d, rel_tol=1e-9, abs_tol=1e-9), (k, got[k], (iata, d))
        assert got[k][0] == iata


def test_nearest_airport_across_the_date_line_with_sparse_airports(spark):
    # Made-up airports: a few near the date line, so answers must cross it and pass coarse levels.
    airports = [("AAA", 0.0, 179.0, "X"), ("BBB", 0.0, -175.0, "Y"), ("CCC", 40.0, 150.0, "Z"),
                ("DDD", -45.0, -140.0, "W"), ("EEE", 10.0, 0.0, "V")]
    rng = random.Random(11)
    pts = [(i, rng.uniform(-80, 80), rng.choice([-1, 1]) * rng.uniform(150, 180)) for i in range(200)]
    dim = spark.createDataFrame(airports, "iata string, latitude double, longitude double, country string")
    df = spark.createDataFrame(pts, "k long, latitude double, longitude double")
    got = {r.k: (r.airport_iata, r.distance_km) for r in nearest_airports(df, dim, "k").collect()}
    want = _brute_nearest(pts, airports)
    for k, (iata, d) in want.items():
        assert got[k][0] == iata and math.isclose(got[k][1], d, rel_tol=1e-9, abs_tol=1e-9), (k, got[k], iata, d)


def test_nearest_airport_west_across_the_date_line(spark):
    # Made-up case: the nearest airport is 11 degrees west across the date line, a farther one
    # 13 degrees east; a bound that assumed a full-width wrapping cell would pick the east one.
    dim = spark.createDataFrame([("WST", 0.0, 170.0, "X"), ("EST", 0.0, -166.0, "Y")],
                                "iata string, latitude double, longitude double, country string")
    df = spark.createDataFrame([(1, 0.0, -179.0)], "k long, latitude double, longitude double")
    assert [r.airport_iata for r in nearest_airports(df, dim, "k").collect()] == ["WST"]


def test_fit_recovers_a_line(spark):
    # Made-up flights along the equator that take half an hour and 0.002 hours per kilometre.
    dim = spark.createDataFrame(
        [(f"A{k:02}", "Africa", 0.0, float(k), "x") for k in range(0, 40, 8)], schemas.AIRPORT_DIMENSION
    )
    rows = []
    for k in range(8, 40, 8):
        km = 6371.0 * math.radians(k)
        r = dict.fromkeys(schemas.POSITION_COLUMNS)
        r.update(snapshot_epoch=1, id=str(k), time=1, ingested_at=dt.datetime(2024, 10, 21), origin_airport_iata="A00",
                 destination_airport_iata=f"A{k:02}", departure_time=0.0, arrival_time=3600 * (0.5 + 0.002 * km))
        rows.append(tuple(r[c] for c in schemas.POSITION_COLUMNS))
    fit = analytics.duration_distance_fit(spark.createDataFrame(rows, schemas.FLIGHT_POSITIONS), dim).collect()
    assert len(fit) == 1 and fit[0].continent_origin == "Africa"
    assert math.isclose(fit[0].slope, 0.002, rel_tol=1e-3) and math.isclose(fit[0].intercept, 0.5, abs_tol=0.01)


