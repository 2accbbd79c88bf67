"""Broadcast of size-checked dimensions, and the joins that attach them to flights.

The airport, airline and country tables are directories of fixed size, while flight tables grow
with the data. Joins against a directory broadcast it only after counting it against a bound
(``limit(bound + 1).count()`` reads at most ``bound + 1`` rows); above the bound the join is left
to a shuffle join, which AQE can still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every executor. The directories hold a few
# thousand rows and node tables at most one row per airport code; a few hundred thousand short
# rows stay within tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000


def fits_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` holds at most ``row_limit`` rows now (reads at most ``row_limit + 1``)."""
    return df.limit(row_limit + 1).count() <= row_limit


def bounded_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` holds at most ``row_limit`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, row_limit) else df


def airline_names(airlines: DataFrame) -> DataFrame:
    """Directory rows keyed by IATA code: (airline_code_iata, airline_seq, name)."""
    return airlines.select(
        F.col("code.iata").alias("_airline_key"), F.col("airline_seq"), F.col("name")
    )


def with_airline_names(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Left join of flights to every airline listing their ``airline_iata`` exactly.

    A code listed by k airlines gives k rows; an unmatched or NULL code gives one row with NULL
    ``name`` and ``airline_seq``. Case and spaces matter.
    """
    names = bounded_broadcast(airline_names(airlines))
    joined = flights.join(names, flights["airline_iata"] == names["_airline_key"], "left")
    return joined.drop("_airline_key")


def airport_role(dimension: DataFrame, role: str) -> DataFrame:
    """The airport dimension renamed for the origin or destination end of a route."""
    if role == "origin":
        names = ("origin_airport_iata", "continent_origin", "origin_lat", "origin_lon", "origin_country")
    elif role == "destination":
        names = (
            "destination_airport_iata",
            "continent_destination",
            "dest_lat",
            "dest_lon",
            "destination_country",
        )
    else:
        raise ValueError(f"unknown airport role {role!r}")
    cols = ("iata", "continent", "latitude", "longitude", "country")
    return dimension.select(*[F.col(c).alias(n) for c, n in zip(cols, names)])


def with_route(flights: DataFrame, dimension: DataFrame, how: str = "left", ends=("origin", "destination")) -> DataFrame:
    """Attach continent, coordinates and country of each route end from the airport dimension.

    Codes match exactly; a code listed by two airports yields one row per listing. ``how`` is
    applied to each end ('left' keeps unmatched ends as NULLs, 'inner' drops them).
    """
    small = fits_broadcast(dimension)
    out = flights
    for role in ends:
        side = airport_role(dimension, role)
        out = out.join(F.broadcast(side) if small else side, f"{role}_airport_iata", how)
    return out
