"""The raw zone: polled snapshots landed under Paris-calendar folders.

Layout: ``<root>/tech_year=YYYY/tech_month=YYYY-MM/tech_day=YYYY-MM-DD/part-*``. Folder keys are
the Europe/Paris calendar date of each poll's ``snapshot_epoch`` (the autumn clock change is
applied by the zone rules). Readers filter on ``tech_day`` to prune folders before any file is
opened.

Below the date, ``content=polled`` holds rows as the feed delivers them and ``content=enriched``
copies of them with flight times, so that enrichment never doubles a poll for its readers. Each
landing has a folder of its own, ``landing=<name>``, and in it one for each attempt to write it. Once
all files of an attempt stand in place, its name is added to the list in ``_landed``; readers see
the listed attempts alone. So a job that stopped at any point, also while its files were moved into
place, can simply run again: its rows land once, neither lost nor doubled, and the rest of a poll
can land later.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck import schemas
from flightdeck.functions import PARIS, epoch_micros, local_date, partition_keys
from flightdeck.functions.timekeys import utc_wall_clock
from flightdeck.operators.dimensions import bounded_broadcast
from flightdeck.operators.polls import newest_epoch, poll
from flightdeck.sources.paths import if_exists

PARTITION_COLUMNS = ["tech_year", "tech_month", "tech_day"]

RAW_ZONE_SCHEMA = T.StructType(
    list(schemas.FLIGHT_POSITIONS.fields)
    + [
        T.StructField("tech_year", T.IntegerType()),
        T.StructField("tech_month", T.StringType()),
        T.StructField("tech_day", T.DateType()),
    ]
)


class SchemaMismatch(ValueError):
    """Raised when rows to land do not carry the declared snapshot columns and types."""


def validate_snapshot_schema(df: DataFrame, schema: T.StructType = schemas.FLIGHT_POSITIONS) -> None:
    """Check that ``df`` has every declared column with its declared type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def with_partition_keys(df: DataFrame, zone: str = PARIS) -> DataFrame:
    keys = partition_keys(F.col("snapshot_epoch"), zone)
    return df.select("*", *[keys[c].alias(c) for c in PARTITION_COLUMNS])


ATTEMPT_COLUMNS = ["content", "landing", "attempt"]
_STORED_SCHEMA = T.StructType(
    list(RAW_ZONE_SCHEMA.fields) + [T.StructField(c, T.StringType()) for c in ATTEMPT_COLUMNS]
)


def _landed(spark: SparkSession, root: str) -> DataFrame:
    """(content, landing, attempt) of every whole landing; if two jobs wrote the same one, one attempt counts."""
    schema = ", ".join(f"{c} string" for c in ATTEMPT_COLUMNS)
    listed = if_exists(lambda: spark.read.schema(schema).parquet(f"{root}/_landed/attempts"))
    if listed is None:
        return spark.createDataFrame([], schema)
    return listed.groupBy("content", "landing").agg(F.min("attempt").alias("attempt"))


def _write_landings(rows: DataFrame, landings: DataFrame, root: str, zone: str, content: str) -> None:
    """Write ``rows`` (with a column ``landing``) as a new attempt, then list it for each of ``landings``."""
    own = {"content": F.lit(content), "attempt": F.lit(uuid.uuid4().hex)}
    keyed = with_partition_keys(rows, zone).withColumns(own)
    keyed.write.mode("append").partitionBy(*PARTITION_COLUMNS, *ATTEMPT_COLUMNS).parquet(root)
    # One file, which appears as a whole or not at all.
    listed = landings.withColumns(own).select(ATTEMPT_COLUMNS)
    listed.coalesce(1).write.mode("append").parquet(f"{root}/_landed/attempts")


def landing_name(rows: DataFrame) -> str:
    """A name made of the rows themselves, whatever their order: the same rows give the same name."""
    part = lambda seed: F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)"))
    found = rows.agg(F.count(F.lit(1)).alias("n"), part(1).alias("a"), part(2).alias("b")).first()
    return f"{found['n']}_{int(found['a'] or 0) % (1 << 64):016x}{int(found['b'] or 0) % (1 << 64):016x}"


def land_snapshots(
    df: DataFrame, root: str, zone: str = PARIS, content: str = "polled", landing: str | None = None
) -> int:
    """Append rows to the raw zone at ``root``; returns the number of polls they belong to.

    Rows are validated against the declared schema first. A landing that the zone already holds
    adds nothing and returns 0. It is known by ``landing``, or else by its rows, which takes one
    more pass over ``df``.
    """
    validate_snapshot_schema(df)
    spark = df.sparkSession
    rows = df.select(*schemas.POSITION_COLUMNS)
    landing = landing or landing_name(rows)
    own = (F.col("content") == F.lit(content)) & (F.col("landing") == F.lit(landing))
    if not _landed(spark, root).where(own).isEmpty():
        return 0
    name = spark.range(1).select(F.lit(landing).alias("landing"))
    _write_landings(rows.withColumn("landing", F.lit(landing)), name, root, zone, content)
    return _stored(spark, root, content).where(own).select("snapshot_epoch").distinct().count()


def land_feed(rows: DataFrame, root: str, zone: str = PARIS) -> None:
    """Append the rows of many named landings (column ``landing``) that the zone does not hold yet."""
    validate_snapshot_schema(rows)
    landed = _landed(rows.sparkSession, root).where("content = 'polled'").select("landing")
    new = rows.select(*schemas.POSITION_COLUMNS, "landing").join(bounded_broadcast(landed), "landing", "left_anti")
    _write_landings(new, new.select("landing").distinct(), root, zone, "polled")


def _stored(spark: SparkSession, root: str, content: str) -> DataFrame:
    rows = spark.read.schema(_STORED_SCHEMA).parquet(root).where(F.col("content") == F.lit(content))
    return rows.join(_landed(spark, root), ATTEMPT_COLUMNS, "left_semi")


def read_raw_zone(spark: SparkSession, root: str, content: str = "polled") -> DataFrame:
    """Read a Parquet raw zone with its declared schema; partition columns come from folders."""
    return _stored(spark, root, content).select(RAW_ZONE_SCHEMA.fieldNames())


# Column order of raw-zone CSV files: poll keys first, then the nineteen feed attributes, then
# the two optional flight-time columns. Files without flight times stop after the feed
# attributes and read back with NULL times.
RAW_CSV_COLUMNS = (
    ["snapshot_epoch", "ingested_at"]
    + [f.name for f in schemas.FEED_FIELDS]
    + ["departure_time", "arrival_time"]
)

_CSV_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_CSV_COLUMNS])


def read_snapshot_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read raw-zone CSV files (with a header, 21 or 23 columns) as typed snapshot rows.

    Columns are positional (``RAW_CSV_COLUMNS``): a file without the two flight-time columns is
    padded with NULLs. Epochs written as floats ('1729500000.0') go through double to a whole
    bigint; an empty field is NULL. Partition columns are discovered from the folder names.
    """
    raw = (
        spark.read.schema(
            T.StructType(
                list(_CSV_TEXT_SCHEMA.fields)
                + [f for f in RAW_ZONE_SCHEMA.fields if f.name in PARTITION_COLUMNS]
            )
        )
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .csv(root)
    )
    types = {f.name: f.dataType for f in schemas.FLIGHT_POSITIONS.fields}
    epochs = {"snapshot_epoch", "time", "departure_time", "arrival_time"}
    cols = []
    for c in schemas.POSITION_COLUMNS:
        if c in epochs:
            cols.append(F.col(c).cast("double").cast("bigint").alias(c))
        elif c == "ingested_at":
            cols.append(F.to_timestamp_ntz(F.col(c)).alias(c))
        elif isinstance(types[c], T.IntegerType):  # also written as 90.0
            cols.append(F.col(c).cast("double").cast("int").alias(c))
        else:
            cols.append(F.col(c).cast(types[c]).alias(c))
    return raw.select(*cols, *PARTITION_COLUMNS)


def latest_snapshot(rows: DataFrame, day: _dt.date | None = None, zone: str = PARIS) -> DataFrame:
    """All rows of the newest poll of ``day`` (local date in ``zone``); raises if it has none.

    The day defaults to the local date of the greatest snapshot_epoch. Landing order plays no
    part: a poll landing late never replaces a newer one. On a raw zone (``tech_day`` present
    and the zone is the folder zone) the day filter prunes folders.
    """
    if day is None:
        top = newest_epoch(rows)
        if top is None:
            raise LookupError("no poll at all")
        day = rows.sparkSession.range(1).select(local_date(F.lit(top), zone).alias("d")).first()["d"]
    if "tech_day" in rows.columns and zone == PARIS:
        on_day = F.col("tech_day") == F.lit(day)
    else:
        on_day = local_date(F.col("snapshot_epoch"), zone) == F.lit(day)
    epoch = newest_epoch(rows, on_day)
    if epoch is None:
        raise LookupError(f"no poll on {day} ({zone})")
    return poll(rows, epoch)


# Feed columns of stamped CSV files: the nineteen attributes, then the two optional flight times.
STAMPED_CSV_COLUMNS = [f.name for f in schemas.FEED_FIELDS] + ["departure_time", "arrival_time"]

_STAMPED_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STAMPED_CSV_COLUMNS]
    + [f for f in RAW_ZONE_SCHEMA.fields if f.name in PARTITION_COLUMNS]
)

# File-name stamp of a poll: local date and time in the folder zone, e.g. flights_20241027_013000.csv.
_STAMP_PATTERN = r"(\d{8}_\d{6})"


def read_stamped_snapshot_csv(spark: SparkSession, root: str, zone: str = PARIS) -> DataFrame:
    """Read raw-zone CSV files that carry the poll time only in their name.

    Files have a header and the nineteen feed columns, optionally followed by departure_time
    and arrival_time (read positionally, shorter files padded with NULLs). The poll time is the
    ``yyyyMMdd_HHmmss`` stamp of the file name in ``zone``, converted to epoch seconds; in the
    repeated autumn hour a stamp is ambiguous and the zone rules pick one of the two instants.
    ``ingested_at`` is the file's modification time (UTC).
    """
    raw = (
        spark.read.schema(_STAMPED_TEXT_SCHEMA)
        .option("header", "true")
        .csv(root)
        .select("*", "_metadata.file_name", "_metadata.file_modification_time")
    )
    stamp = F.regexp_extract(F.col("file_name"), _STAMP_PATTERN, 1)
    local = F.to_timestamp_ntz(stamp, F.lit("yyyyMMdd_HHmmss"))
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
    epoch = (epoch_micros(utc) / F.lit(1_000_000)).cast("bigint")
    types = {f.name: f.dataType for f in schemas.FLIGHT_POSITIONS.fields}
    cols = []
    for c in schemas.POSITION_COLUMNS:
        if c == "snapshot_epoch":
            cols.append(epoch.alias(c))
        elif c == "ingested_at":
            cols.append(utc_wall_clock(F.col("file_modification_time")).alias(c))
        elif c in ("time",):
            cols.append(F.col(c).cast("double").cast("bigint").alias(c))
        elif isinstance(types[c], T.IntegerType):  # also written as 90.0
            cols.append(F.col(c).cast("double").cast("int").alias(c))
        else:
            cols.append(F.col(c).cast(types[c]).alias(c))
    return raw.select(*cols, *PARTITION_COLUMNS)


# A snapshot file, or the folder that holds its parts.
_SNAPSHOT_FILE = re.compile(r"flights_(?:details_)?(\d{8}_\d{6})\.csv")


def latest_snapshot_file(spark: SparkSession, root: str, day: _dt.date | None = None) -> DataFrame:
    """All rows of the newest snapshot file of ``day``, with the ``stamp`` of its name.

    Only names decide, so a file that landed late never hides a newer poll; files are listed, and
    only the newest is read. Plain and enriched files (``flights_<stamp>.csv`` and
    ``flights_details_<stamp>.csv``) of the same stamp count together. Columns go by header name.
    The day defaults to the latest one with a file; a day without files raises LookupError. Where
    files stand in day folders (``tech_day=...``), only that day's folder is listed.
    """
    for folder in _day_folders(spark, root, day):
        files = spark.read.option("recursiveFileLookup", "true").text(folder).inputFiles()
        named = [(found[1], found[0], file) for file in files if (found := _SNAPSHOT_FILE.search(file))]
        stamp = max((s for s, _, _ in named if day is None or s.startswith(f"{day:%Y%m%d}")), default=None)
        if stamp is not None:
            parts: dict[str, list[str]] = {}
            for s, name, file in named:
                if s == stamp:
                    parts.setdefault(name, []).append(file)
            return reduce(DataFrame.unionByName, [_snapshot_file(spark, p, stamp) for p in parts.values()])
    raise LookupError(f"no snapshot file {'at all' if day is None else f'on {day}'}")


def _day_folders(spark: SparkSession, root: str, day: _dt.date | None) -> list[str]:
    """The folders of ``day``, or of all days, newest first; ``root`` itself if it has no day folders."""
    path = spark._jvm.org.apache.hadoop.fs.Path

    def matching(days: str) -> list[str]:
        found = []
        for pattern in (f"tech_day={days}", f"tech_year=*/tech_month=*/tech_day={days}"):
            place = path(f"{root}/{pattern}")
            found += place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place) or []
        return sorted((f.getPath().toString() for f in found), key=lambda p: p.rpartition("=")[2], reverse=True)

    if day is not None and (own := matching(f"{day:%Y-%m-%d}")):
        return own
    every = matching("*")
    return [root] if not every else every if day is None else []


def _snapshot_file(spark: SparkSession, parts: list[str], stamp: str) -> DataFrame:
    raw = spark.read.option("header", "true").csv(parts)
    columns = [F.lit(stamp).alias("stamp")]
    for field in [*schemas.FEED_FIELDS, *schemas.FLIGHT_TIME_FIELDS]:
        text = F.nullif(F.col(field.name), F.lit("")) if field.name in raw.columns else F.lit(None).cast("string")
        kind = T.LongType() if field in schemas.FLIGHT_TIME_FIELDS else field.dataType
        whole = isinstance(kind, (T.IntegerType, T.LongType))  # also written as 90.0
        columns.append((text.cast("double") if whole else text).cast(kind).alias(field.name))
    return raw.select(*columns)
