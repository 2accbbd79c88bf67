"""Readers of files as the poller and the directory download land them.

* Feed records: JSON lines, one object per tracked aircraft, with the nineteen feed attributes
  (and, for enriched polls, departure_time and arrival_time). The poll time is either a
  ``snapshot_epoch`` field of each record or given by the caller for the whole file set.
* The airport file: headerless CSV with fourteen columns, where a missing value is the text
  ``\\N`` or empty.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck import schemas
from flightdeck.functions.timekeys import ntz_literal, utc_wall_clock
from flightdeck.sources.airports import MISSING_CODE

_FEED_JSON = T.StructType(
    [T.StructField("snapshot_epoch", T.DoubleType())]
    + [T.StructField(f.name, f.dataType) for f in schemas.FEED_FIELDS]
    + list(schemas.FLIGHT_TIME_FIELDS)
)


def read_feed_landings(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows of every landing below ``root``, with the name of their ``landing``.

    A landing is a folder ``landing=<poll epoch>_<anything>`` of JSON records that do not tell the
    poll time themselves. Absent attributes and empty text are NULL.
    """
    schema = T.StructType([*_FEED_JSON.fields[1:], T.StructField("landing", T.StringType())])
    raw = spark.read.schema(schema).json(root).select("*", "_metadata.file_modification_time")
    values = {
        f.name: F.nullif(F.col(f.name), F.lit("")) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in _FEED_JSON.fields[1:]
    }
    values["snapshot_epoch"] = F.substring_index("landing", "_", 1).cast("bigint")
    values["ingested_at"] = utc_wall_clock(F.col("file_modification_time"))
    return raw.select(*[values[c].alias(c) for c in schemas.POSITION_COLUMNS], "landing")


def read_feed_json(
    spark: SparkSession,
    path: str,
    snapshot_epoch: int | None = None,
    ingested_at: _dt.datetime | None = None,
) -> DataFrame:
    """Landed feed records as snapshot rows with the declared position schema.

    ``snapshot_epoch`` overrides (or supplies) the poll time; ``ingested_at`` defaults to the
    files' modification time. Epochs written as floats become whole bigints via double.
    """
    raw = spark.read.schema(_FEED_JSON).json(path).select("*", "_metadata.file_modification_time")
    epoch = F.lit(snapshot_epoch).cast("bigint") if snapshot_epoch is not None else F.col("snapshot_epoch").cast("bigint")
    landed = (
        ntz_literal(ingested_at) if ingested_at is not None else utc_wall_clock(F.col("file_modification_time"))
    )
    cols = {c: F.col(c) for c in raw.columns}
    cols["snapshot_epoch"] = epoch
    cols["ingested_at"] = landed
    return raw.select(*[cols[c].alias(c) for c in schemas.POSITION_COLUMNS])


_AIRPORT_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.AIRPORTS_RAW.fields])


def read_airports_csv(spark: SparkSession, path: str, escape: str = "\\") -> DataFrame:
    """The headerless fourteen-column airport file with the declared airport schema.

    ``\\N`` and empty text are NULL in every column; quoted text keeps its commas, line breaks and
    outer spaces. ``escape`` stands before a quote within text.
    """
    raw = (
        spark.read.schema(_AIRPORT_TEXT)
        .options(header="false", quote='"', escape=escape, multiLine="true")
        .csv(path)
    )
    known = lambda name: F.when(~F.col(name).isin(MISSING_CODE, ""), F.col(name))
    return raw.select(*[known(f.name).cast(f.dataType).alias(f.name) for f in schemas.AIRPORTS_RAW.fields])
