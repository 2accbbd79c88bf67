"""Inputs shared by several queries, built from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.sources import tables
from flightdeck.sources.airports import airport_dimension

# Dimension SQL shared by the reference queries written for DuckDB over the same tables.
AIRPORT_DIMENSION_SQL = r"""
SELECT a.iata, coalesce(c.continent, 'Unknown') AS continent, a.latitude, a.longitude, a.country
FROM airports_raw a LEFT JOIN country_continents c ON a.country = c.country
WHERE a.iata IS NOT NULL AND a.iata <> '\N'
  AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND a.country IS NOT NULL
"""

NEWEST_POLL_SQL = """
SELECT * FROM flight_positions
WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM flight_positions)
"""

def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport dimension built from the folder's airport file and country lookup."""
    return airport_dimension(
        tables.airports_raw(spark, data_dir), tables.country_continents(spark, data_dir)
    )
