"""The airport dimension: code, continent, coordinates and country of every usable airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck import schemas
from flightdeck.operators.dimensions import bounded_broadcast
from flightdeck.sources.versions import read_version, write_version

# How the airport file spells a missing code.
MISSING_CODE = "\\N"

# Continent of an airport whose country the lookup does not list.
UNKNOWN_CONTINENT = "Unknown"


def airports_with_code(airports_raw: DataFrame) -> DataFrame:
    """Airports whose IATA code is present (not NULL and not the text '\\N')."""
    return airports_raw.where(F.col("iata").isNotNull() & (F.col("iata") != F.lit(MISSING_CODE)))


def airport_dimension(airports_raw: DataFrame, country_continents: DataFrame) -> DataFrame:
    """(iata, continent, latitude, longitude, country), one row per usable airport.

    Keeps airports with a code, coordinates and a country; the continent comes from an exact,
    case-sensitive country lookup, else 'Unknown'. A code shared by two airports stays on both.
    """
    kept = airports_with_code(airports_raw).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("country").isNotNull()
    )
    lookup = bounded_broadcast(country_continents.select(F.col("country").alias("_cc"), "continent"))
    joined = kept.join(lookup, kept["country"] == lookup["_cc"], "left")
    return joined.select(
        "iata",
        F.coalesce(F.col("continent"), F.lit(UNKNOWN_CONTINENT)).alias("continent"),
        "latitude",
        "longitude",
        "country",
    )


def store_airport_dimension(dimension: DataFrame, path: str) -> str:
    """Store the dimension as a new version of the Parquet table at ``path`` (it replaces the
    previous version for readers); returns the version stamp."""
    return write_version(dimension, path, single_file=True)


def load_airport_dimension(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    """Reload the stored dimension (newest version by default) with its declared schema."""
    return read_version(spark, path, schemas.AIRPORT_DIMENSION, version)
