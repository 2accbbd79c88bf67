"""Calendar keys of epoch seconds in a named time zone.

Instants are kept as epoch seconds. A wall-clock time is built as TIMESTAMP_NTZ (UTC) and moved to
the zone with ``convert_timezone``; casting that to string or date never consults the session time
zone, so results do not depend on how the session is configured, and the autumn clock change is
applied by the zone rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone whose calendar names the raw-zone folders and the daily reports.
PARIS = "Europe/Paris"



def _epoch0() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ; built from text so no zone is consulted."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_time(epoch_seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", epoch_seconds, _epoch0())


def local_time(epoch_seconds: Column, zone: str = PARIS) -> Column:
    """Epoch seconds as a wall-clock TIMESTAMP_NTZ in ``zone``, daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time(epoch_seconds))


def local_date(epoch_seconds: Column, zone: str = PARIS) -> Column:
    return local_time(epoch_seconds, zone).cast("date")


def local_hour(epoch_seconds: Column, zone: str = PARIS) -> Column:
    return F.hour(local_time(epoch_seconds, zone))


def partition_keys(epoch_seconds: Column, zone: str = PARIS) -> dict[str, Column]:
    """Folder keys (tech_year, tech_month, tech_day) and file stamp of a poll, in ``zone``."""
    text = local_time(epoch_seconds, zone).cast("string")  # 'yyyy-MM-dd HH:mm:ss'
    return {
        "tech_year": F.substring(text, 1, 4).cast("int"),
        "tech_month": F.substring(text, 1, 7),
        "tech_day": F.substring(text, 1, 10).cast("date"),
        "stamp": F.concat(
            F.translate(F.substring(text, 1, 10), "-", ""),
            F.lit("_"),
            F.translate(F.substring(text, 12, 8), ":", ""),
        ),
    }


def epoch_micros(wall_clock_utc: Column) -> Column:
    """Microseconds since 1970-01-01 of a UTC wall-clock TIMESTAMP_NTZ (no zone consulted)."""
    return F.timestamp_diff("MICROSECOND", _epoch0(), wall_clock_utc)


def utc_instant(wall_clock_utc: Column) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ as an instant (TIMESTAMP), independent of the session zone."""
    return F.timestamp_micros(epoch_micros(wall_clock_utc))


def utc_wall_clock(instant: Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch0())


def ntz_literal(value) -> Column:
    """A Python datetime as a TIMESTAMP_NTZ literal, taken as written (no zone conversion)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
