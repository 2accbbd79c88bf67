"""Quality steps on made-up rows: fill counts, empty columns, rules, landing order, duplicates."""

from __future__ import annotations

import datetime as dt
import random

from flightdeck import schemas
from flightdeck.operators.quality import column_fill_counts, drop_empty_columns
from flightdeck.plans import quality
from tests.helpers import spark_rows


def _row(epoch, fid, ingested, **kw):
    r = dict.fromkeys(schemas.POSITION_COLUMNS)
    r.update(snapshot_epoch=epoch, id=fid, time=epoch - 5, ingested_at=ingested, on_ground=0, latitude=1.0,
             longitude=2.0, heading=10, altitude=100)
    r.update(kw)
    return tuple(r[c] for c in schemas.POSITION_COLUMNS)


def test_fill_counts_and_dropping_empty_columns(spark):
    df = spark.createDataFrame(
        [("", None, 1, " "), (None, None, 2, ""), ("x", None, None, None)], "a string, b string, c int, d string"
    )
    counts = {r[0]: (r[1], r[2]) for r in spark_rows(column_fill_counts(df))}
    assert counts == {"a": (1, 3), "b": (0, 3), "c": (2, 3), "d": (1, 3)}
    kept = drop_empty_columns(df)
    assert kept.columns == ["a", "c", "d"] and kept.count() == 3
    assert drop_empty_columns(kept).columns == kept.columns


def test_position_rules(spark):
    t = dt.datetime(2024, 10, 21)
    rows = [
        _row(100, "0000000a", t),
        _row(100, "0000000B", t, latitude=None, heading=360),
        _row(100, "0000000c", t, longitude=181.0, on_ground=2, altitude=-5, time=101),
        _row(100, "c", t, on_ground=None),
    ]
    got = sorted(spark_rows(quality.position_failures(spark.createDataFrame(rows, schemas.FLIGHT_POSITIONS))))
    assert got == sorted([
        (100, "0000000B", "lat_range"), (100, "0000000B", "heading_range"), (100, "0000000B", "id_format"),
        (100, "0000000c", "lon_range"), (100, "0000000c", "on_ground_flag"), (100, "0000000c", "altitude_negative"),
        (100, "0000000c", "time_after_poll"), (100, "c", "on_ground_flag"), (100, "c", "id_format"),
    ])


def test_late_polls_and_duplicates(spark):
    t0 = dt.datetime(2024, 10, 21, 0, 0)
    e = 1729468800  # 2024-10-21 00:00 UTC
    rows = [
        _row(e + 1000, "0000000a", t0 + dt.timedelta(seconds=1000)),
        _row(e + 2000, "0000000a", t0 + dt.timedelta(seconds=9000)),  # lands after 3000 did
        _row(e + 3000, "0000000a", t0 + dt.timedelta(seconds=3000)),
        _row(e + 3000, "0000000a", t0 + dt.timedelta(seconds=3000)),  # exact copy
        _row(e + 3000, "0000000a", t0 + dt.timedelta(days=1)),  # re-landing a day later
        _row(e + 3000, "0000000b", t0 + dt.timedelta(seconds=3000)),
    ]
    df = spark.createDataFrame(rows, schemas.FLIGHT_POSITIONS)
    late = spark_rows(quality.late_poll_report(df))
    assert late == [(e + 2000, t0 + dt.timedelta(seconds=9000), 7000, 1, 1)]
    dup = spark_rows(quality.duplicate_rows_report(df))
    assert dup == [(e + 3000, 1, 2, 1, 2)]
    dedup = quality.deduplicated_positions(df)
    assert sorted((r.snapshot_epoch, r.id, r.ingested_at) for r in dedup.collect()) == [
        (e + 1000, "0000000a", t0 + dt.timedelta(seconds=1000)),
        (e + 2000, "0000000a", t0 + dt.timedelta(seconds=9000)),
        (e + 3000, "0000000a", t0 + dt.timedelta(seconds=3000)),
        (e + 3000, "0000000b", t0 + dt.timedelta(seconds=3000)),
    ]
    assert sorted(spark_rows(quality.deduplicated_positions(dedup))) == sorted(spark_rows(dedup))


def test_flight_slice_positions(spark, small_dir):
    from flightdeck.operators.polls import newest_poll
    from flightdeck.sources import tables
    from tests.conftest import duck

    got = spark_rows(quality.flight_slice(newest_poll(tables.positions(spark, small_dir)), 2, 8))
    want = duck(small_dir).execute(quality.FLIGHT_SLICE_SQL.replace("400", "2").replace("450", "8")).fetchall()
    assert len(got) == 6 and [r[0] for r in sorted(got)] == list(range(2, 8))
    assert sorted(got) == sorted(want)
    assert spark_rows(quality.flight_slice(newest_poll(tables.positions(spark, small_dir)), 5, 5)) == []


def test_hot_keys_shrink_before_the_shuffle(spark, small_dir):
    from flightdeck.plans import history
    from flightdeck.sources import tables

    pos = tables.positions(spark, small_dir)
    dedup_plan = quality.deduplicated_positions(pos)._jdf.queryExecution().executedPlan().toString()
    assert dedup_plan.index("row_number(), 1, Partial") > dedup_plan.index("Exchange hashpartitioning")
    sessions_plan = history.flight_sessions(pos)._jdf.queryExecution().executedPlan().toString()
    first_exchange = sessions_plan.rindex("Exchange hashpartitioning")
    assert "partial_count" in sessions_plan[first_exchange:]


def test_late_polls_in_any_landing_order(spark):
    rng = random.Random(5)
    epochs = rng.sample(range(1_729_500_000, 1_729_600_000), 120)
    landed = {e: dt.datetime(2024, 10, 21) + dt.timedelta(seconds=rng.randrange(60)) for e in epochs}  # with ties
    landed[epochs[0]] = None
    rows = [(e, at) for e, at in landed.items()]
    columns = "snapshot_epoch bigint, ingested_at timestamp_ntz"
    found = {r.snapshot_epoch: r.newer_polls_before for r in quality.late_poll_report(spark.createDataFrame(rows, columns)).collect()}
    wanted = {e: sum(f > e and b is not None and b < at for f, b in rows) for e, at in rows if at is not None}
    assert found == {e: n for e, n in wanted.items() if n}
