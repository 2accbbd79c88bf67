"""Indicator rules on small made-up polls: ties, the NULL-name group, empty input, fan-out."""

from __future__ import annotations


from flightdeck import schemas
from flightdeck.plans import indicators
from flightdeck.sources.airports import airport_dimension
from tests.helpers import spark_rows

POS = schemas.FLIGHT_POSITIONS


def _pos(spark, rows):
    """Rows of (id, airline_iata, on_ground, origin, destination) in one made-up poll."""
    full = []
    for i, a, g, o, d in rows:
        r = dict.fromkeys(schemas.POSITION_COLUMNS)
        r.update(snapshot_epoch=1000, id=i, airline_iata=a, on_ground=g, origin_airport_iata=o,
                 destination_airport_iata=d, time=990)
        full.append(tuple(r[c] for c in schemas.POSITION_COLUMNS))
    return spark.createDataFrame(full, POS)


def _airlines(spark, rows):
    return spark.createDataFrame([(s, n, (i, c), "X") for s, n, i, c in rows], schemas.AIRLINES)


def test_shared_code_counts_for_each_airline_and_ties_break_by_name(spark):
    poll = _pos(spark, [("a", "AA", 0, None, None), ("b", "AA", 0, None, None), ("c", "BB", 0, None, None),
                        ("d", "BB", 0, None, None), ("e", "BB", 1, None, None), ("f", None, 0, None, None)])
    airlines = _airlines(spark, [(0, "Zeta", "AA", "ZZA"), (1, "Alpha", "AA", "ALA"), (2, "Beta", "BB", "")])
    counts = dict(spark_rows(indicators.active_flights_per_airline(poll, airlines)))
    assert counts == {"Zeta": 2, "Alpha": 2, "Beta": 2}
    assert spark_rows(indicators.top_active_airline(poll, airlines)) == [("Alpha", 2)]


def test_unmatched_group_is_null_and_can_win(spark):
    poll = _pos(spark, [("a", "q1", 0, None, None), ("b", "Q2 ", 0, None, None), ("c", "AA", 0, None, None)])
    airlines = _airlines(spark, [(0, "Alpha", "AA", "ALA")])
    assert spark_rows(indicators.top_active_airline(poll, airlines)) == [(None, 2)]


def test_no_airborne_rows_give_no_row(spark):
    poll = _pos(spark, [("a", "AA", 1, None, None)])
    airlines = _airlines(spark, [(0, "Alpha", "AA", "ALA")])
    assert spark_rows(indicators.top_active_airline(poll, airlines)) == []


def _dim(spark):
    raw = spark.createDataFrame(
        [
            (1, "One", "c", "France", "CDG", "LFPG", 49.0, 2.5, 0, 1.0, "E", "Europe/Paris", "airport", "x"),
            (2, "Two", "c", "France", "ORY", "LFPO", 48.7, 2.4, 0, 1.0, "E", "Europe/Paris", "airport", "x"),
            (3, "Three", "c", "Atlantis", "ATL", "XXXX", 10.0, 10.0, 0, 1.0, "E", "\\N", "airport", "x"),
            (4, "Four", "c", "Atlantis", "\\N", "YYYY", 11.0, 11.0, 0, 1.0, "E", "\\N", "airport", "x"),
            (5, "Five", "c", "Japan", "KIX", "RJBB", 34.4, 135.2, 0, 9.0, "N", "Asia/Tokyo", "airport", "x"),
        ],
        schemas.AIRPORTS_RAW,
    )
    cc = spark.createDataFrame([("France", "Europe"), ("Japan", "Asia")], schemas.COUNTRY_CONTINENTS)
    return airport_dimension(raw, cc)


def test_regional_winner_dropped_when_null_group_leads(spark):
    dim = _dim(spark)
    poll = _pos(spark, [("a", "ZZ", 1, "CDG", "ORY"), ("b", "ZZ", 0, "ORY", "CDG"), ("c", "AA", 0, "CDG", "ORY"),
                        ("d", "AA", 0, "ATL", "ATL"), ("e", "AA", 0, "CDG", "KIX")])
    airlines = _airlines(spark, [(0, "Alpha", "AA", "ALA")])
    default = dict((r[0], (r[1], r[2])) for r in spark_rows(indicators.top_regional_airline(poll, dim, airlines)))
    assert default == {"Unknown": ("Alpha", 1)}
    named = dict((r[0], (r[1], r[2])) for r in spark_rows(
        indicators.top_regional_airline(poll, dim, airlines, named_only=True)))
    assert named == {"Unknown": ("Alpha", 1), "Europe": ("Alpha", 1)}


def test_longest_flight_all_null_distances_returns_smallest_id(spark):
    dim = _dim(spark)
    poll = _pos(spark, [("b", "AA", 0, "XXX", "ORY"), ("a", "AA", 0, None, None)])
    rows = spark_rows(indicators.longest_active_flight(poll, dim))
    assert len(rows) == 1 and rows[0][0] == "a" and rows[0][-1] is None


def test_dimension_drops_missing_codes_and_defaults_continent(spark):
    rows = dict((r[0], r[1]) for r in spark_rows(_dim(spark)))
    assert rows == {"CDG": "Europe", "ORY": "Europe", "ATL": "Unknown", "KIX": "Asia"}


def test_plans_broadcast_directories_and_push_filters(spark, small_dir):
    from flightdeck.operators.polls import newest_poll
    from flightdeck.plans.common import dimension
    from flightdeck.sources import tables

    df = indicators.regional_airline_counts(
        newest_poll(tables.positions(spark, small_dir)), dimension(spark, small_dir), tables.airlines(spark, small_dir)
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(snapshot_epoch), EqualTo(snapshot_epoch," in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
