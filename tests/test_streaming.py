"""Streaming jobs on small landing files built by the tests: restarts, late polls, lateness."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

from flightdeck import schemas
from flightdeck.streaming import dedup, events, state, windows


def _row(epoch, fid, ingested, airline="AA", on_ground=0, altitude=1000):
    r = dict.fromkeys(schemas.POSITION_COLUMNS)
    r.update(snapshot_epoch=epoch, id=fid, time=epoch, ingested_at=ingested, airline_iata=airline,
             on_ground=on_ground, altitude=altitude)
    return tuple(r[c] for c in schemas.POSITION_COLUMNS)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, schemas.FLIGHT_POSITIONS).repartition(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


D = 86400
T0 = dt.datetime(2024, 10, 21)


def _t(hours):
    return T0 + dt.timedelta(hours=hours)


def test_dedup_and_counts_survive_a_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    first = [_row(100, "a", _t(0)), _row(100, "a", _t(0)), _row(100, "b", _t(0), on_ground=1)]
    later = [_row(200, "a", _t(1)), _row(100, "a", _t(24)), _row(50, "c", _t(30))]  # re-landing, then a late poll
    _land(spark, landing, first)
    dedup.stream_deduplicate_positions(spark, landing, f"{root}/dedup", f"{root}/ck1")
    dedup.stream_poll_counts(spark, landing, f"{root}/counts", f"{root}/ck2")
    _land(spark, landing, later)
    dedup.stream_deduplicate_positions(spark, landing, f"{root}/dedup", f"{root}/ck1")
    dedup.stream_poll_counts(spark, landing, f"{root}/counts", f"{root}/ck2")
    dedup.stream_deduplicate_positions(spark, landing, f"{root}/dedup", f"{root}/ck1")  # nothing new
    kept = sorted((r.snapshot_epoch, r.id, r.ingested_at) for r in dedup.read_deduplicated(spark, f"{root}/dedup").collect())
    assert kept == [(50, "c", _t(30)), (100, "a", _t(0)), (100, "b", _t(0)), (200, "a", _t(1))]
    counts = sorted(tuple(r) for r in dedup.read_poll_counts(spark, f"{root}/counts").select(
        "snapshot_epoch", "n_rows", "n_airborne", "n_flights").collect())
    assert counts == [(50, 1, 1, 1), (100, 4, 3, 2), (200, 1, 1, 1)]


def test_state_keeps_the_newest_poll(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    _land(spark, landing, [_row(300, "a", _t(0), altitude=3)])
    state.current_flight_state(spark, landing, f"{root}/table", f"{root}/ck")
    _land(spark, landing, [_row(200, "a", _t(5), altitude=2), _row(100, "b", _t(5), altitude=1)])  # older poll, late
    state.current_flight_state(spark, landing, f"{root}/table", f"{root}/ck")
    got = sorted((r.id, r.snapshot_epoch, r.altitude) for r in state.read_flight_state(spark, f"{root}/table").collect())
    assert got == [("a", 300, 3), ("b", 100, 1)]
    # Folding the log into a base keeps the content; later changes still apply on top of it.
    assert state.compact_flight_state(spark, f"{root}/table") is not None
    _land(spark, landing, [_row(400, "b", _t(6), altitude=4)])
    state.current_flight_state(spark, landing, f"{root}/table", f"{root}/ck")
    got = sorted((r.id, r.snapshot_epoch, r.altitude) for r in state.read_flight_state(spark, f"{root}/table").collect())
    assert got == [("a", 300, 3), ("b", 400, 4)]
    state.compact_flight_state(spark, f"{root}/table")
    again = sorted((r.id, r.snapshot_epoch, r.altitude) for r in state.read_flight_state(spark, f"{root}/table").collect())
    assert again == got


def test_daily_windows_drop_rows_past_the_lateness(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    # One landing: day 0 for two flights; a later landing reaches day 1 + 7 hours, which closes day 0
    # (its end plus six hours has passed); a row for day 0 landing after that is dropped.
    _land(spark, landing, [_row(1000, "a", _t(0)), _row(2000, "b", _t(0))])
    _land(spark, landing, [_row(D + 7 * 3600, "c", _t(31)), _row(D + 100, "d", _t(31))])
    windows.stream_daily_airline_flights(spark, landing, f"{root}/state", f"{root}/ck")
    _land(spark, landing, [_row(1500, "e", _t(32)), _row(D + 200, "f", _t(32))])
    windows.stream_daily_airline_flights(spark, landing, f"{root}/state", f"{root}/ck")
    closed = sorted(tuple(r) for r in windows.read_closed_windows(spark, f"{root}/state").collect())
    assert closed == [(dt.datetime(1970, 1, 1), "AA", 2)]
    open_ = sorted(tuple(r) for r in windows.read_open_windows(spark, f"{root}/state").collect())
    assert open_ == [(dt.datetime(1970, 1, 2), "AA", 3)]
    late = [tuple(r) for r in windows.read_late_rows(spark, f"{root}/state").collect()]
    assert late == [(dt.datetime(1970, 1, 1), "AA", 1)]


def test_batch_writes_are_once_only_and_ignore_uncommitted_attempts(spark):
    from flightdeck.streaming.common import read_batches, write_batch
    from pyspark.sql import types as T

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    assert write_batch(spark.createDataFrame([("a", 1)], schema), root, 0)
    assert not write_batch(spark.createDataFrame([("a", 99)], schema), root, 0)  # a re-run of batch 0
    # An attempt cut short before its commit marker: files land, no marker.
    (spark.createDataFrame([("b", 5)], schema).selectExpr("*", "CAST(1 AS BIGINT) AS batch_id", "'cut' AS attempt")
     .write.mode("append").partitionBy("batch_id", "attempt").parquet(root))
    assert write_batch(spark.createDataFrame([("b", 2)], schema), root, 1)
    rows = sorted((r.k, r.v, r.batch_id) for r in read_batches(spark, root, schema).collect())
    assert rows == [("a", 1, 0), ("b", 2, 1)]
    assert [(r.k, r.v) for r in read_batches(spark, root, schema, before=1).collect()] == [("a", 1)]


def test_late_polls_correct_flight_events(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"

    def land(*rows):
        _land(spark, landing, [_row(epoch, fid, _t(0), on_ground=ground) for epoch, fid, ground in rows])
        for _ in range(2):  # the second run finds nothing new
            events.stream_flight_events(spark, landing, f"{root}/events", f"{root}/ck")
        found = events.read_flight_events(spark, f"{root}/events").collect()
        return sorted((r.id, r.event, r.seen_before, r.seen_after) for r in found)

    takeoff = ("a", "takeoff", 100, 300)
    assert land((100, "a", 1), (300, "a", 0), (100, "b", None), (300, "b", 0)) == [takeoff]
    # A poll between the two moves the take-off; another flight lands.
    assert land((200, "a", 0), (400, "b", 1)) == [("a", "takeoff", 100, 200), ("b", "landing", 300, 400)]
    # The first poll turns out to have seen the flight in the air as well: it never took off.
    assert land((100, "a", 0)) == [("b", "landing", 300, 400)]
