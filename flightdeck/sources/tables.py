"""Typed readers of the input tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``). Each reader passes
the declared schema, so scans project and push filters down without inference, and a table whose
physical types drift fails at the scan instead of deep inside a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck import schemas

TABLE_SCHEMAS = {
    "flight_positions": schemas.FLIGHT_POSITIONS,
    "flight_details": schemas.FLIGHT_DETAILS,
    "fleet_positions": schemas.FLEET_POSITIONS,
    "fleet_details": schemas.FLIGHT_DETAILS,
    "area_positions": schemas.FLEET_POSITIONS,
    "airports_raw": schemas.AIRPORTS_RAW,
    "airlines": schemas.AIRLINES,
    "country_continents": schemas.COUNTRY_CONTINENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_positions")


def details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_details")


def fleet_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fleet_positions")


def fleet_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fleet_details")


def area_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_positions")


def airports_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports_raw")


def airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airlines")


def country_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_continents")
