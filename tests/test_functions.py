"""Column expressions: distance laws, manufacturer rule, Paris calendar keys, phases."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightdeck.functions import (
    duration_hours,
    effective_airline_code,
    effective_arrival,
    flight_phase,
    manufacturer_of_model,
    partition_keys,
)

HALF_CIRCUMFERENCE = math.pi * 6371.0


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_manufacturer_rule(spark):
    texts = [("Airbus A320-214",), ("BOEING 737-8",), ("embraer E190",), ("Albatros L-39",), ("Cessna 172",),
             ("Tecnam P2008",), ("Bombardier CRJ",), ("Pilatus PC-12",), (None,), ("Airbus Boeing",)]
    got = _eval(spark, texts, "m string", manufacturer_of_model(F.col("m")))
    assert got == ["Airbus", "Boeing", "Embraer", "ATR", "Cessna", "Tecnam", "Bombardier", "Autre", "Autre", "Airbus"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="abcdefghijklmnoprstuvwyzABCEIMNORST -0123", max_size=20), min_size=1, max_size=10))
def test_manufacturer_ignores_case(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    rows = df.select(
        manufacturer_of_model(F.col("m")).alias("a"),
        manufacturer_of_model(F.upper("m")).alias("b"),
        manufacturer_of_model(F.lower("m")).alias("c"),
    ).collect()
    assert all(r.a == r.b == r.c for r in rows)


def test_paris_keys_cross_the_autumn_clock_change(spark):
    epochs = [
        (int(dt.datetime(2024, 10, 26, 23, 30, tzinfo=dt.timezone.utc).timestamp()),),  # 01:30 CEST on the 27th
        (int(dt.datetime(2024, 10, 27, 0, 30, tzinfo=dt.timezone.utc).timestamp()),),  # 02:30 CEST
        (int(dt.datetime(2024, 10, 27, 1, 30, tzinfo=dt.timezone.utc).timestamp()),),  # 02:30 CET, same stamp
        (int(dt.datetime(2024, 10, 21, 21, 59, 59, tzinfo=dt.timezone.utc).timestamp()),),
    ]
    keys = partition_keys(F.col("e"))
    rows = spark.createDataFrame(epochs, "e long").select(*[c.alias(n) for n, c in keys.items()]).collect()
    assert rows[0].tech_day == dt.date(2024, 10, 27) and rows[0].stamp == "20241027_013000"
    assert rows[1].stamp == rows[2].stamp == "20241027_023000"
    assert rows[3].tech_day == dt.date(2024, 10, 21) and rows[3].tech_month == "2024-10" and rows[3].tech_year == 2024


def test_keys_do_not_depend_on_the_session_zone(spark):
    e = int(dt.datetime(2024, 10, 27, 1, 30, tzinfo=dt.timezone.utc).timestamp())
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Europe/Paris"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            keys = partition_keys(F.col("e"))
            results.append(tuple(spark.createDataFrame([(e,)], "e long").select(*keys.values()).first()))
        assert len(set(results)) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_times_codes_and_phases(spark):
    rows = [(100, 0, 50, 0, 300, "", "ABC"), (100, None, 70, 1, None, None, "ABC"), (None, 10, None, None, -300, "XY", "Q"),
            (7200, 3600, 0, 0, 0, "Z1", None)]
    df = spark.createDataFrame(rows, "dep long, real long, est long, g int, vs int, iata string, icao string")
    got = df.select(
        duration_hours(F.col("dep"), F.col("real")).alias("h"),
        effective_arrival(F.col("real"), F.col("est")).alias("arr"),
        effective_airline_code(F.col("iata"), F.col("icao")).alias("code"),
        flight_phase(F.col("g"), F.col("vs")).alias("phase"),
    ).collect()
    assert [r.h for r in got] == [-100 / 3600.0, None, None, -1.0]
    assert [r.arr for r in got] == [50, 70, 10, 3600]
    assert [r.code for r in got] == ["ABC", "ABC", "XY", "Z1"]
    assert [r.phase for r in got] == ["climb", "ground", "unknown", "cruise"]
