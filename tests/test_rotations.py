"""Rotations, airline identity and flown tracks on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from flightdeck import schemas
from flightdeck.plans.carriers import airline_exclusive_routes, airline_identity_map
from flightdeck.plans.rotations import aircraft_turnarounds, knock_on_delays
from flightdeck.plans.tracks import flown_tracks, track_points

NOW = dt.datetime(2024, 10, 21)


def _positions(spark, schema, *rows):
    fields = schema.fieldNames()
    filled = [{**dict.fromkeys(fields), "time": r["snapshot_epoch"], "ingested_at": NOW, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in fields) for r in filled], schema)


def _details(spark, documents):
    rows = [(0, fid, NOW + dt.timedelta(minutes=n), text) for n, (fid, text) in enumerate(documents)]
    return spark.createDataFrame(rows, schemas.FLIGHT_DETAILS)


def _times(planned, real, estimated_arrival=None):
    pair = lambda times: dict(zip(("departure", "arrival"), times))
    return json.dumps({"time": {"scheduled": pair(planned), "real": pair(real), "estimated": {"arrival": estimated_arrival}}})


def _leg(epoch, fid, origin, destination, registration="R1"):
    return {"snapshot_epoch": epoch, "id": fid, "registration": registration,
            "origin_airport_iata": origin, "destination_airport_iata": destination}


@pytest.fixture(scope="module")
def fleet(spark):
    positions = _positions(
        spark, schemas.FLEET_POSITIONS,
        _leg(1, "a", "XXX", "YYY"), _leg(2, "a", "AAA", "BBB"), _leg(2, "a", "AAA", "BBB"),
        _leg(3, "b", "BBB", "CCC"), _leg(4, "c", "CCC", "DDD"), _leg(5, "d", "DDD", "AAA"),
        _leg(6, "e", "BBB", "AAA"), _leg(7, "u", "AAA", "BBB", ""),
    )
    documents = _details(spark, [
        ("a", _times((0, 10_000), (0, 99_999))),  # replaced by a newer document
        ("a", _times((0, 10_000), (0, 0), 11_000)),
        ("a", "<html>"),
        ("b", _times((12_000, 20_000), (13_200, 21_200))),
        ("c", _times((22_000, 30_000), (23_800, 30_100))),
        ("d", _times((31_000, 40_000), (33_000, None))),
    ])
    return positions, documents


def test_turnarounds_join_consecutive_flights_at_one_airport(fleet):
    rows = sorted((r.id, r.next_id, r.airport_iata, r.ground_minutes) for r in aircraft_turnarounds(*fleet).collect())
    assert rows == [
        ("a", "b", "BBB", pytest.approx(2200 / 60)), ("b", "c", "CCC", pytest.approx(2600 / 60)),
        ("c", "d", "DDD", pytest.approx(2900 / 60)),
    ]


def test_delays_chain_until_an_aircraft_arrives_in_time(fleet):
    rows = [tuple(r) for r in knock_on_delays(*fleet).collect()]
    assert rows == [("a", "c", "R1", "BBB", 2, pytest.approx((1200 + 1800) / 60))]


def test_exclusive_routes_ignore_spelling(spark):
    flight = lambda fid, airline, origin: {"snapshot_epoch": 1, "id": fid, "airline_iata": airline,
                                           "origin_airport_iata": origin, "destination_airport_iata": "ZZZ"}
    positions = _positions(
        spark, schemas.FLIGHT_POSITIONS,
        flight("1", "AA", "XXX"), flight("2", "aa ", "xxx"), flight("3", "AA", "YYY"), flight("4", "BB", "YYY "),
        flight("5", " ", "XXX"), flight("6", None, "XXX"),
    )
    rows = sorted(tuple(r) for r in airline_exclusive_routes(positions).collect())
    assert rows == [("AA", 3, 2, pytest.approx(2 / 3)), ("BB", 1, 0, 0.0)]


def test_identity_needs_a_single_airline_at_the_first_step_that_matches(spark):
    airlines = spark.createDataFrame(
        [(1, "One", ("AA", "AAA"), None), (2, "Two", ("AA", "BBB"), None), (3, "Three", ("CC", ""), None)], schemas.AIRLINES
    )
    pairs = [("AA", "aaa"), ("ZZ", "BBB"), ("AA", "ZZZ"), ("CC", None), ("ZZ", None), (None, None)]
    positions = _positions(spark, schemas.FLIGHT_POSITIONS, *[
        {"snapshot_epoch": 1, "id": str(n), "airline_iata": iata, "airline_icao": icao} for n, (iata, icao) in enumerate(pairs)
    ])
    rows = {(r.airline_iata, r.airline_icao): (r.airline_seq, r.name, r.method) for r in airline_identity_map(positions, airlines).collect()}
    assert rows == {
        ("AA", "AAA"): (1, "One", "both"), ("ZZ", "BBB"): (2, "Two", "icao"), ("AA", "ZZZ"): (None, None, "ambiguous"),
        ("CC", None): (3, "Three", "iata"), ("ZZ", None): (None, None, "unknown"),
    }


def test_tracks_prefer_polled_points(spark):
    point = lambda time, lat, lon, fid="a": {"snapshot_epoch": 9, "id": fid, "time": time, "latitude": lat, "longitude": lon}
    positions = _positions(
        spark, schemas.FLIGHT_POSITIONS, point(1, 0.0, 0.0), point(1, 0.0, 0.0), point(3, 0.0, 2.0), point(4, None, 9.0), point(1, 0.0, 0.0, "b"),
    )
    trail = [{"ts": 2, "lat": 1.0, "lng": 1.0}, {"ts": 3, "lat": -5.0, "lng": 5.0}, {"ts": 5, "lat": 1.0}]
    details = _details(spark, [("a", json.dumps({"trail": trail})), ("a", json.dumps({"trail": trail[::-1]})), ("b", "{")])
    (row,) = flown_tracks(track_points(positions, details)).collect()
    assert (row.id, row.n_points, row.first_time, row.last_time) == ("a", 3, 1, 3)
    assert row.direct_km == pytest.approx(222.39, abs=0.01) and row.flown_km == pytest.approx(2 * 157.25, abs=0.05)
