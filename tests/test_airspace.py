"""Encounters, holding circles, lost tracks, connections and fleet history on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from flightdeck import schemas
from flightdeck.operators.graph import chain_positions
from flightdeck.plans.airspace import close_encounters, holding_patterns, relinked_flights
from flightdeck.plans.connections import earliest_arrivals
from flightdeck.plans.fleet import (
    aircraft_operator_periods,
    distinct_aircraft_rollup,
    peak_aircraft_on_ground,
    take_in_aircraft,
    with_operator,
)
from flightdeck.plans.tracks import position_at_fetch

NOW = dt.datetime(2024, 10, 21)


def positions(spark, *rows):
    fields = schemas.FLIGHT_POSITIONS.fieldNames()
    filled = [{**dict.fromkeys(fields), "time": r["snapshot_epoch"], "ingested_at": NOW, "on_ground": 0, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in fields) for r in filled], schemas.FLIGHT_POSITIONS)


def test_encounters_are_found_across_the_date_line_and_the_pole(spark):
    at = lambda fid, lat, lon, alt=1000, epoch=1: {"snapshot_epoch": epoch, "id": fid, "latitude": lat, "longitude": lon, "altitude": alt}
    rows = positions(
        spark, at("b", 0.0, 179.98), at("a", 0.0, -179.98), at("c", 89.99, 0.0), at("d", 89.99, 180.0), at("e", 0.0, 179.98, 2000),
        at("f", 0.0, 179.98, epoch=2), at("b", 0.0, 179.95, epoch=3), at("a", 0.0, 179.95, epoch=3), at("a", 0.0, 179.95, epoch=3))
    found = sorted((r.id_a, r.id_b, r.first_epoch, r.last_epoch, r.n_polls) for r in close_encounters(rows).collect())
    assert found == [("a", "b", 1, 3, 2), ("c", "d", 1, 1, 1)]


def test_circles_count_on_balance_and_before_landing(spark):
    def flown(fid, headings, down=True):
        rows = [{"snapshot_epoch": i * 20, "id": fid, "heading": h, "destination_airport_iata": "AAA"} for i, h in enumerate(headings)]
        return rows + ([{"snapshot_epoch": len(headings) * 20, "id": fid, "on_ground": 1}] if down else [])

    circle = [0, 90, 180, 270]
    rows = positions(
        spark, *flown("right", [0, *circle, 0, *circle, 0]), *flown("left", [*circle, 0][::-1]), *flown("eight", [*circle, 0, *circle[::-1]][:8]),
        *flown("up", [*circle, 0], False), *flown("half", [0, 180, 0, 180]), *flown("straight", [5, 5]))
    found = {r.id: tuple(r)[1:] for r in holding_patterns(rows).collect()}
    assert found == {
        "right": ("AAA", 720, 2, 20, 200), "left": ("AAA", 360, 1, 0, 80), "eight": ("AAA", 360, 1, 0, 80), "half": ("AAA", 540, 1, 0, 60)}


def test_lost_flights_are_linked_one_to_one(spark):
    part = lambda fid, first, last, **marks: [{"snapshot_epoch": t, "id": fid, **marks} for t in (first, last)]
    rows = positions(
        spark, *part("a", 0, 100, callsign="X1"), *part("b", 200, 300, callsign=" x1"), *part("c", 400, 500, callsign="X1", registration="R"),
        *part("d", 450, 500, callsign="X1"), *part("e", 600, 700, registration="R", callsign="X2"), *part("f", 2601, 2700, callsign="X2"))
    found = {r.id: (r.journey_id, r.part_no, r.gap_seconds) for r in relinked_flights(rows).collect()}
    assert found == {"a": ("a", 1, None), "b": ("a", 2, 100), "c": ("a", 3, 100), "d": ("d", 1, None), "e": ("e", 1, None), "f": ("f", 1, None)}


def test_chains_of_any_length_lead_to_their_first_node(spark):
    links = [(i + 1, i) for i in range(20)] + [(101, 100)]
    found = sorted(tuple(r) for r in chain_positions(spark.createDataFrame(links, "node long, previous long")).collect())
    assert found == [(i + 1, 0, i + 1) for i in range(20)] + [(101, 100, 1)]


def test_connections_equal_trying_every_flight(spark):
    r = random.Random(3)
    flights = []
    for n in range(250):
        origin, destination = r.sample("ABCDEFGHIJKL", 2)
        leaves = r.randrange(0, 60_000, 300)
        flights.append((f"{n:03}", origin, destination, leaves, leaves + r.randrange(900, 9000, 300)))
    caught = {f for f in flights if f[1] == "A" and f[3] >= 5000}
    while more := {f for f in flights if f[1] != "A" and any(c[2] == f[1] and c[4] + 2700 <= f[3] for c in caught)} - caught:
        caught |= more
    expected = {d: min((f[4], f[0]) for f in caught if f[2] == d) for d in {f[2] for f in caught} - {"A"}}
    table = spark.createDataFrame(flights, "id string, origin string, destination string, departure long, arrival long")
    assert {x.airport_iata: (x.arrival_time, x.flight_id) for x in earliest_arrivals(table, "A", 5000).collect()} == expected
    assert earliest_arrivals(table.where("false")).count() == 0


def test_operator_periods_and_joins_on_them(spark):
    seen = lambda epoch, airline, fid="x", reg="r1 ": {"snapshot_epoch": epoch, "registration": reg, "airline_iata": airline, "id": fid}
    rows = positions(spark, seen(1, "AA"), seen(2, "aa ", "y"), seen(3, "AA"), seen(3, "BB"), seen(4, "BB"), seen(5, " "), seen(6, "AA"))
    periods = aircraft_operator_periods(rows)
    assert sorted(tuple(r) for r in periods.collect()) == [
        ("R1", "AA", 1, 4, 2, 2), ("R1", "AA", 6, None, 6, 1), ("R1", "BB", 4, 6, 4, 1)]
    asked = positions(spark, *[seen(t, None) for t in (0, 1, 3, 4, 5, 9)])
    found = sorted((r.snapshot_epoch, r.operator) for r in with_operator(asked, periods).collect())
    assert found == [(0, None), (1, "AA"), (3, "AA"), (4, "BB"), (5, "BB"), (9, "AA")]


def test_peaks_carry_over_from_one_day_to_the_next(spark):
    stays = [("A", 0, 300_000), ("A", 90_000, 100_000), ("A", 100_000, 100_010), ("A", 250_000, 250_005), ("A", 9, 9), ("B", 5, 6), ("B", None, 6)]
    table = spark.createDataFrame(stays, "airport_iata string, arrival_time long, next_departure_time long")
    assert sorted(tuple(r) for r in peak_aircraft_on_ground(table).collect()) == [("A", 4, 2, 90_000, 10_015), ("B", 1, 1, 5, 1)]


def test_summaries_of_days_taken_in_apart_estimate_the_whole(spark, tmp_path):
    r, rows = random.Random(4), []
    for day in range(3):
        for _ in range(3000):
            rows.append({"snapshot_epoch": day * 86_400 + 40_000, "id": "x", "icao_24bit": r.choice(["", f"{r.randrange(2500):x}"]), "airline_iata": r.choice([None, "AA", "aa"])})
    table = positions(spark, *rows)
    for day in (2, 0, 1, 1):  # in any order, one of them twice
        take_in_aircraft(table.where(f"snapshot_epoch div 86400 = {day}"), str(tmp_path / "summaries"))
    found = {(x.level, x.day, x.airline_iata): x.est_aircraft for x in distinct_aircraft_rollup(spark.read.parquet(str(tmp_path / "summaries"))).collect()}
    exact = {}
    for row in rows:
        day = dt.date(1970, 1, 1) + dt.timedelta(days=row["snapshot_epoch"] // 86_400)
        for key in [("day_airline", day, row["airline_iata"]), ("day", day, None), ("airline", None, row["airline_iata"]), ("total", None, None)]:
            exact.setdefault(key, set()).add(row["icao_24bit"])
    assert found.keys() == exact.keys()
    assert all(found[k] == pytest.approx(len(v), rel=0.05) for k, v in exact.items())


def test_each_document_takes_the_last_position_before_it(spark):
    at = lambda time, lat, epoch=50, fid="a": {"snapshot_epoch": epoch, "id": fid, "time": time, "latitude": lat, "longitude": 1.0}
    rows = positions(spark, at(10, 1.0), at(20, 2.0), at(20, 3.0, 60), at(21, 4.0), at(15, None), at(10, 9.0, fid="b"))
    fetch = lambda fid, seconds: (0, fid, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds), None)
    details = spark.createDataFrame([fetch("a", 20), fetch("a", 20), fetch("a", 20.5), fetch("a", 9), fetch("c", 50)], schemas.FLIGHT_DETAILS)
    found = sorted(((r.id, r.latitude, r.age_seconds) for r in position_at_fetch(details, rows).collect()), key=str)
    assert found == [("a", 3.0, 0.0), ("a", 3.0, 0.0), ("a", 3.0, 0.5), ("a", None, None), ("c", None, None)]
