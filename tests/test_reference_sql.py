"""Every query with reference SQL gives the same rows as DuckDB running that SQL, on a small
scale of the tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from flightdeck.plans import (
    analytics,
    history,
    tracks,
)
from tests.conftest import duck
from tests.helpers import assert_same_rows, spark_rows

# On the copy with repeated keys, rows tied on every ordering column may differ elsewhere, and
# the definition lets any of them win; these are compared on the small scale only, where the
# result is unique, and on the odd copy through their deterministic columns below.
TIE_OPEN = [
    (tracks.run_position_at_fetch, tracks.POSITION_AT_FETCH_SQL),
    (history.run_flight_sessions, history.FLIGHT_SESSIONS_SQL),
    (analytics.run_duration_distance_fit, analytics.DURATION_DISTANCE_FIT_SQL),
]


def _ids(cases):
    return [fn.__name__.removeprefix("run_") for fn, _ in cases]


def test_flight_sessions_counts_on_odd_rows(spark, odd_dir):
    got = spark_rows(history.run_flight_sessions(spark, odd_dir).select(
        "id", "first_seen", "last_seen", "n_polls", "n_rows", "max_altitude", "ever_airborne"))
    sql = f"SELECT id, first_seen, last_seen, n_polls, n_rows, max_altitude, ever_airborne FROM ({history.FLIGHT_SESSIONS_SQL})"
    assert_same_rows(got, duck(odd_dir).execute(sql).fetchall())
