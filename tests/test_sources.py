"""Raw zone landing and scans, newest-poll selection, directory shapes, indicator files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flightdeck import schemas
from flightdeck.sources import details, rawzone, tables
from flightdeck.sources.landed import read_airports_csv, read_feed_json, read_feed_landings
from flightdeck.sources.paths import if_exists


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _row(epoch, fid, ingested, **kw):
    r = dict.fromkeys(schemas.POSITION_COLUMNS)
    r.update(snapshot_epoch=epoch, id=fid, time=epoch - 5, ingested_at=ingested, **kw)
    return tuple(r[c] for c in schemas.POSITION_COLUMNS)


def _utc(*a):
    return int(dt.datetime(*a, tzinfo=dt.timezone.utc).timestamp())


def test_landing_is_partitioned_by_paris_day_and_idempotent(spark):
    t = dt.datetime(2024, 10, 27, 3, 0)
    rows = [
        _row(_utc(2024, 10, 26, 23, 30), "0000000a", t),  # Paris date 2024-10-27
        _row(_utc(2024, 10, 26, 21, 30), "0000000b", t),  # Paris date 2024-10-26
        _row(_utc(2024, 10, 26, 21, 30), "0000000b", t),  # exact copy, kept
    ]
    df = spark.createDataFrame(rows, schemas.FLIGHT_POSITIONS)
    root = _scratch() + "/zone"
    assert rawzone.land_snapshots(df, root) == 2
    assert rawzone.land_snapshots(df, root) == 0
    back = rawzone.read_raw_zone(spark, root)
    days = sorted((r.id, str(r.tech_day), r.tech_month) for r in back.collect())
    assert days == [("0000000a", "2024-10-27", "2024-10"), ("0000000b", "2024-10-26", "2024-10"),
                    ("0000000b", "2024-10-26", "2024-10")]
    assert any(p.startswith("tech_year=2024") for p in os.listdir(root))


def test_the_rest_of_a_poll_can_land_later(spark, odd_dir):
    rows = tables.positions(spark, odd_dir)
    cut = rows.select("ingested_at").distinct().orderBy("ingested_at").take(4)[-1][0]  # within the first poll
    parts = [rows.where(F.col("ingested_at") <= F.lit(cut)), rows.where(F.col("ingested_at") > F.lit(cut))]
    root = _scratch() + "/zone"
    assert all(rawzone.land_snapshots(p, root) > 0 for p in parts)
    assert [rawzone.land_snapshots(p, root) for p in parts] == [0, 0]
    back = rawzone.read_raw_zone(spark, root).select(rows.columns)
    assert back.count() == rows.count() and back.exceptAll(rows).isEmpty()
    assert rawzone.land_snapshots(parts[0], root, content="enriched") > 0
    assert rawzone.read_raw_zone(spark, root).count() == rows.count()
    assert rawzone.read_raw_zone(spark, root, content="enriched").count() == parts[0].count()


def test_a_landing_cut_short_is_completed_by_the_next_run(spark, small_dir):
    rows = tables.positions(spark, small_dir).orderBy("snapshot_epoch", "id", "ingested_at").limit(500)
    root = _scratch() + "/zone"
    # As a job leaves it that stopped while its files were moved into place: some of them, and nothing listed.
    half = rows.limit(200).withColumns({"landing": F.lit("one"), "content": F.lit("polled"), "attempt": F.lit("0")})
    rawzone.with_partition_keys(half).write.partitionBy(*rawzone.PARTITION_COLUMNS, *rawzone.ATTEMPT_COLUMNS).parquet(root)
    assert rawzone.read_raw_zone(spark, root).isEmpty()
    for polls in (rows.select("snapshot_epoch").distinct().count(), 0):
        assert rawzone.land_snapshots(rows, root, landing="one") == polls
        back = rawzone.read_raw_zone(spark, root).select(rows.columns)
        assert back.count() == 500 and back.exceptAll(rows).isEmpty()
    rawzone.land_feed(rows.withColumn("landing", F.lit("one")), root)
    assert rawzone.read_raw_zone(spark, root).count() == 500


def test_only_a_missing_path_counts_as_nothing_there(spark):
    assert if_exists(lambda: spark.read.schema("a int").parquet(_scratch() + "/zone")) is None
    with pytest.raises(AnalysisException):
        if_exists(lambda: spark.range(1).select("b"))


def test_documents_are_judged_apart_from_the_types_of_their_fields(spark):
    # Made-up payloads.
    payloads = {
        '{"time":{"real":{"departure":1729500000.0}}}': 1729500000,
        '{"airline":[], "time":{"real":{"departure":5}}}': 5,
        ' {"time":null} ': None,
        '{"a":1}<html>': "rejected", '{"a":1},{"b":2}': "rejected", '{"a":': "rejected", "[1]": "rejected", "": "rejected",
    }
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string")
    found = {r.payload: r.departure if r.parsable else "rejected" for r in details.parsed(rows).select(
        "payload", "parsable", F.col("doc.time.real.departure").alias("departure")).collect()}
    assert found == payloads


def test_landing_rejects_undeclared_types(spark):
    df = spark.createDataFrame([(1, "x")], "snapshot_epoch int, id string")
    with pytest.raises(rawzone.SchemaMismatch):
        rawzone.land_snapshots(df, _scratch() + "/zone")


def test_csv_scan_reads_short_and_float_epoch_files(spark):
    root = _scratch() + "/csv"
    head = ",".join(rawzone.RAW_CSV_COLUMNS)
    feed = ["12.5", "1.5", "0000000a", "ABC123", "90", "30000", "450", "", "A320", "F-ABCD", "1729500000.0",
            "CDG", "NRT", "AF1", "AF", "0", "-64", "AFR1", "AFR"]
    full = os.path.join(root, "tech_year=2024", "tech_month=2024-10", "tech_day=2024-10-21")
    short = os.path.join(root, "tech_year=2024", "tech_month=2024-10", "tech_day=2024-10-22")
    os.makedirs(full)
    os.makedirs(short)
    with open(os.path.join(full, "a.csv"), "w") as fh:
        fh.write(head + "\n")
        fh.write(",".join(["1729500010.0", "2024-10-21 08:40:30"] + feed + ["1729400000.0", "1729600000.0"]) + "\n")
    with open(os.path.join(short, "b.csv"), "w") as fh:
        fh.write(",".join(rawzone.RAW_CSV_COLUMNS[:-2]) + "\n")
        fh.write(",".join(["1729590000", "2024-10-22 09:40:30"] + feed) + "\n")
    rows = sorted(rawzone.read_snapshot_csv(spark, root).collect(), key=lambda r: r.snapshot_epoch)
    assert [r.snapshot_epoch for r in rows] == [1729500010, 1729590000]
    assert (rows[0].departure_time, rows[0].arrival_time) == (1729400000, 1729600000)
    assert (rows[1].departure_time, rows[1].arrival_time) == (None, None)
    assert rows[0].squawk is None and rows[0].time == 1729500000 and rows[0].vertical_speed == -64
    assert str(rows[1].tech_day) == "2024-10-22"


def test_latest_snapshot_by_paris_day_and_error_on_empty_day(spark):
    late = dt.datetime(2024, 10, 23, 0, 0)
    rows = [
        _row(_utc(2024, 10, 21, 10, 0), "0000000a", dt.datetime(2024, 10, 21, 10, 1)),
        _row(_utc(2024, 10, 21, 8, 0), "0000000b", late),  # lands late, never replaces the newer poll
        _row(_utc(2024, 10, 21, 22, 30), "0000000c", dt.datetime(2024, 10, 21, 22, 31)),  # Paris 22nd
    ]
    df = spark.createDataFrame(rows, schemas.FLIGHT_POSITIONS)
    assert [r.id for r in rawzone.latest_snapshot(df, dt.date(2024, 10, 21)).collect()] == ["0000000a"]
    assert [r.id for r in rawzone.latest_snapshot(df).collect()] == ["0000000c"]
    assert [r.id for r in rawzone.latest_snapshot(df, dt.date(2024, 10, 21), zone="UTC").collect()] == ["0000000c"]
    with pytest.raises(LookupError):
        rawzone.latest_snapshot(df, dt.date(2024, 10, 25))


def test_feed_json_records(spark):
    folder = _scratch()
    # Made-up feed records: one plain, one enriched with float epochs.
    with open(f"{folder}/poll.json", "w") as fh:
        fh.write('{"latitude": 1.5, "longitude": 2.5, "id": "0000000a", "icao_24bit": "ABC", "heading": 10, '
                 '"altitude": 0, "ground_speed": 5, "squawk": null, "aircraft_code": "A320", "registration": "", '
                 '"time": 1729500000, "origin_airport_iata": "CDG", "destination_airport_iata": null, '
                 '"number": "AF1", "airline_iata": "AF", "on_ground": 1, "vertical_speed": 0, "callsign": "AFR1", '
                 '"airline_icao": "AFR"}\n')
        fh.write('{"id": "0000000b", "time": 1729500001, "departure_time": 1729400000.0, '
                 '"arrival_time": 1729600000.0, "snapshot_epoch": 1.7295e9}\n')
    when = dt.datetime(2024, 10, 21, 8, 0, 5)
    rows = sorted(read_feed_json(spark, f"{folder}/poll.json", 1729500010, when).collect(), key=lambda r: r.id)
    assert [r.snapshot_epoch for r in rows] == [1729500010, 1729500010]
    assert rows[0].registration == "" and rows[0].on_ground == 1 and rows[0].ingested_at == when
    assert (rows[1].departure_time, rows[1].arrival_time) == (1729400000.0, 1729600000.0)
    own = read_feed_json(spark, f"{folder}/poll.json").where("id = '0000000b'").first()
    assert own.snapshot_epoch == 1729500000
    assert read_feed_json(spark, f"{folder}/poll.json").schema == schemas.FLIGHT_POSITIONS


def test_airport_csv_reads_missing_values_as_null(spark):
    folder = _scratch()
    # Made-up airport lines in the fourteen-column layout.
    with open(f"{folder}/airports.dat", "w") as fh:
        fh.write('1,"Alpha Field","Town","Utopia","AAA","XAAA",10.5,20.25,100,1,"E","Europe/Paris","airport","OurAirports"\n')
        fh.write('2,"Beta, Strip","City","Utopia",\\N,"XBBB",-5.0,30.0,5,\\N,"U",\\N,"airport","OurAirports"\n')
    rows = sorted(read_airports_csv(spark, f"{folder}/airports.dat").collect(), key=lambda r: r.airport_id)
    assert rows[0].iata == "AAA" and rows[0].latitude == 10.5 and rows[0].timezone == 1.0
    assert rows[1].name == "Beta, Strip" and rows[1].iata is None and rows[1].timezone is None
    assert rows[1].tz_database_time_zone is None


def test_airport_csv_keeps_any_text(spark):
    folder = _scratch()
    names = [' Outer "quoted" ', "Two\nlines, and a comma", "Ends in a quote\"", "\u00c9t\u00e9", "Carriage\r\nreturn"]
    for escape in ("\\", '"'):
        with open(f"{folder}/airports.dat", "w", newline="") as fh:  # made-up airports
            for n, name in enumerate(names):
                text = name.replace('"', escape + '"')
                fh.write(f'{n},"{text}","","Utopia","AAA",\\N,1.5,2.5,0,1,"E",\\N,"airport","x"\n')
        rows = sorted(read_airports_csv(spark, f"{folder}/airports.dat", escape).collect(), key=lambda r: r.airport_id)
        assert [r.name for r in rows] == names and {r.city for r in rows} == {None}


def _snapshot_file(folder, name, header, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as fh:
        fh.write("\n".join([header, *lines]) + "\n")


def test_latest_snapshot_file_goes_by_name_and_header(spark):
    root = _scratch()
    # Made-up snapshot files; the newest poll was written first.
    _snapshot_file(f"{root}/a", "flights_20241021_100000.csv", "destination_airport_iata,id,origin_airport_iata,heading",
                   "BBB,1,AAA,90.0", 'BBB,2,"",')
    _snapshot_file(f"{root}/a", "flights_details_20241021_100000.csv", "id,arrival_time", "3,1729500000.0")
    _snapshot_file(f"{root}/a", "flights_details_20241021_080000.csv", "id", "4")
    _snapshot_file(f"{root}/b", "flights_20241020_235959.csv", "id", "5")
    rows = sorted(rawzone.latest_snapshot_file(spark, root).collect(), key=lambda r: r.id)
    assert [(r.stamp, r.id, r.origin_airport_iata, r.destination_airport_iata, r.heading, r.arrival_time) for r in rows] == [
        ("20241021_100000", "1", "AAA", "BBB", 90, None),
        ("20241021_100000", "2", None, "BBB", None, None),
        ("20241021_100000", "3", None, None, None, 1729500000),
    ]
    assert [r.id for r in rawzone.latest_snapshot_file(spark, root, dt.date(2024, 10, 20)).collect()] == ["5"]
    with pytest.raises(LookupError):
        rawzone.latest_snapshot_file(spark, root, dt.date(2024, 10, 22))


def test_only_the_folder_of_the_wanted_day_is_searched(spark):
    root = _scratch()
    # Made-up snapshot files; the one under the 20th has a name of the 21st, and the 22nd has a folder but no file.
    _snapshot_file(f"{root}/tech_year=2024/tech_month=2024-10/tech_day=2024-10-20", "flights_20241021_100000.csv", "id", "1")
    _snapshot_file(f"{root}/tech_year=2024/tech_month=2024-10/tech_day=2024-10-21", "flights_20241021_080000.csv", "id", "2")
    os.makedirs(f"{root}/tech_year=2024/tech_month=2024-10/tech_day=2024-10-22")
    for day in (None, dt.date(2024, 10, 21)):
        assert [r.id for r in rawzone.latest_snapshot_file(spark, root, day).collect()] == ["2"]
    for day in (dt.date(2024, 10, 20), dt.date(2024, 10, 22), dt.date(2024, 10, 23)):
        with pytest.raises(LookupError):
            rawzone.latest_snapshot_file(spark, root, day)


def test_feed_landings_are_stored_once_each(spark):
    feed, zone = _scratch(), f"{_scratch()}/zone"

    def land(name, *ids):
        os.makedirs(f"{feed}/landing={name}")
        with open(f"{feed}/landing={name}/part.json", "w") as fh:  # made-up feed records
            fh.writelines(f'{{"id": "{i}", "callsign": "", "on_ground": 1}}\n' for i in ids)
        for _ in range(2):
            rawzone.land_feed(read_feed_landings(spark, feed), zone)
        return sorted((r.snapshot_epoch, r.id, r.callsign) for r in rawzone.read_raw_zone(spark, zone).collect())

    first = [(1729500000, "a", None), (1729500000, "a", None), (1729500000, "b", None)]
    assert land("1729500000_2024-10-21", "a", "a", "b") == first
    assert land("1729500000_2024-10-22", "a") == sorted([*first, (1729500000, "a", None)])


def test_stamped_csv_takes_the_poll_time_from_the_file_name(spark):
    root = _scratch() + "/stamped"
    day = os.path.join(root, "tech_year=2024", "tech_month=2024-10", "tech_day=2024-10-27")
    os.makedirs(day)
    head19 = ",".join(rawzone.STAMPED_CSV_COLUMNS[:19])
    # Made-up feed rows in the original file layout.
    feed = ["12.5", "1.5", "0000000a", "ABC123", "90", "30000", "450", "", "A320", "F-ABCD", "1729985300",
            "CDG", "NRT", "AF1", "AF", "0", "-64", "AFR1", "AFR"]
    with open(os.path.join(day, "flights_20241027_013000.csv"), "w") as fh:  # 23:30 UTC on the 26th
        fh.write(head19 + "\n" + ",".join(feed) + "\n")
    with open(os.path.join(day, "flights_details_20241027_033000.csv"), "w") as fh:  # 02:30 UTC, winter time
        fh.write(",".join(rawzone.STAMPED_CSV_COLUMNS) + "\n")
        fh.write(",".join(feed[:2] + ["0000000b"] + feed[3:] + ["1729980000.0", "1729990000.0"]) + "\n")
    rows = sorted(rawzone.read_stamped_snapshot_csv(spark, root).collect(), key=lambda r: r.id)
    assert [r.snapshot_epoch for r in rows] == [1729985400, 1729996200]
    assert (rows[0].departure_time, rows[1].departure_time, rows[1].arrival_time) == (None, 1729980000.0, 1729990000.0)
    assert rows[0].squawk is None and rows[0].time == 1729985300 and str(rows[0].tech_day) == "2024-10-27"
    latest = rawzone.latest_snapshot(rawzone.read_stamped_snapshot_csv(spark, root))
    assert [r.id for r in latest.collect()] == ["0000000b"]
