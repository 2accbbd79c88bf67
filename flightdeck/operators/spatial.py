"""Exact nearest-neighbour search between points and airports, without comparing all pairs.

Airports are bucketed into latitude/longitude cells at a sequence of cell sizes. At one size,
each point is compared only with the airports of its own cell and the eight around it (a
broadcast equi-join on the cell key). The best candidate is certified when it is closer than
any point outside that 3x3 block can be: R * (latitude gap to the block's north or south edge)
or R * asin(cos(lat) * sin(longitude gap to its east or west edge)), the great-circle distance
to the nearest meridian outside the block. Points whose best candidate is not certified (or
that found none) go on to the next, coarser size. The coarsest size covers the whole globe, so
every point ends with its exact nearest airport. Each level's best candidates are persisted, so
the whole search runs as one job in which every level is computed once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import EARTH_RADIUS_KM, haversine_km
from flightdeck.operators.dimensions import fits_broadcast

# Cell sizes in degrees, finest first; the last one makes the 3x3 block cover the globe. Each
# divides 360, so every longitude cell, including the one that wraps at 180, has the full width
# the distance bound assumes.
CELL_SIZES_DEG = (1.0, 4.0, 20.0, 180.0)


def _lat_cell(lat: Column, size: float) -> Column:
    n = math.ceil(180.0 / size)
    return F.least(F.floor((lat + 90.0) / size), F.lit(n - 1)).cast("int")


def _lon_cell(lon: Column, size: float) -> Column:
    n = math.ceil(360.0 / size)
    return F.pmod(F.floor((lon + 180.0) / size), F.lit(n)).cast("int")


def _block_bound_km(lat: Column, lon: Column, size: float) -> Column:
    """Least distance from the point to anything outside its 3x3 block of cells."""
    n_lat = math.ceil(180.0 / size)
    n_lon = math.ceil(360.0 / size)
    ci = _lat_cell(lat, size)
    inf = F.lit(float("inf"))
    south_edge = (ci - 1) * size - 90.0
    north_edge = (ci + 2) * size - 90.0
    south = F.when(ci - 1 <= 0, inf).otherwise(F.radians(lat - south_edge) * EARTH_RADIUS_KM)
    north = F.when(ci + 2 >= n_lat, inf).otherwise(F.radians(north_edge - lat) * EARTH_RADIUS_KM)
    if n_lon <= 3:
        east_west = inf
    else:
        cj = F.floor((lon + 180.0) / size)
        west_gap = (lon + 180.0) - (cj - 1) * size
        east_gap = (cj + 2) * size - (lon + 180.0)
        gap = F.radians(F.least(west_gap, east_gap, F.lit(90.0)))
        east_west = F.asin(F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(gap))) * EARTH_RADIUS_KM
    return F.least(south, north, east_west)


def _neighbour_cells(lat: Column, lon: Column, size: float) -> Column:
    n_lat = math.ceil(180.0 / size)
    n_lon = math.ceil(360.0 / size)
    ci, cj = _lat_cell(lat, size), _lon_cell(lon, size)
    cells = []
    for di in (-1, 0, 1):
        for dj in (-1, 0, 1):
            i = ci + di
            j = F.pmod(cj + dj, F.lit(n_lon))
            cells.append(F.when((i >= 0) & (i < n_lat), F.struct(i.alias("ci"), j.cast("int").alias("cj"))))
    return F.array_distinct(F.filter(F.array(*cells), lambda c: c.isNotNull()))


def nearest_airports(
    points: DataFrame,
    airports: DataFrame,
    key: str,
    sizes: Sequence[float] = CELL_SIZES_DEG,
) -> DataFrame:
    """For every row of ``points`` (``key``, latitude, longitude), its nearest airport.

    ``airports`` has (iata, latitude, longitude, country). Returns (``key``, airport_iata,
    country, distance_km); ties go to the smallest iata, then latitude, then longitude.
    """
    for size in sizes:
        if (360.0 / size) != int(360.0 / size):
            raise ValueError(f"cell size {size} does not divide 360 degrees")
    pending = points.select(key, "latitude", "longitude")
    small = fits_broadcast(airports)
    settled = []
    for level, size in enumerate(sizes):
        last = level == len(sizes) - 1
        grid = (
            airports.select(
                _lat_cell(F.col("latitude"), size).alias("ci"),
                _lon_cell(F.col("longitude"), size).alias("cj"),
                F.col("iata").alias("a_iata"),
                F.col("latitude").alias("a_lat"),
                F.col("longitude").alias("a_lon"),
                F.col("country").alias("a_country"),
            )
        )
        grid = F.broadcast(grid) if small else grid
        probes = pending.select(
            key,
            "latitude",
            "longitude",
            F.explode(_neighbour_cells(F.col("latitude"), F.col("longitude"), size)).alias("cell"),
        ).select(key, "latitude", "longitude", "cell.ci", "cell.cj")
        cand = probes.join(grid, ["ci", "cj"])
        dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("a_lat"), F.col("a_lon"))
        best = cand.groupBy(key, "latitude", "longitude").agg(
            F.min(F.struct(dist.alias("d"), "a_iata", "a_lat", "a_lon", "a_country")).alias("b")
        )
        best = best.withColumn("bound", _block_bound_km(F.col("latitude"), F.col("longitude"), size))
        best = best.persist(StorageLevel.MEMORY_AND_DISK)
        ok = F.lit(True) if last else (F.col("b.d") < F.col("bound") * (1 - 1e-12))
        settled.append(best.where(ok).select(key, "b"))
        if last:
            break
        pending = pending.join(best.where(ok).select(key), key, "left_anti")
    out = settled[0]
    for df in settled[1:]:
        out = out.unionByName(df)
    return out.select(
        key,
        F.col("b.a_iata").alias("airport_iata"),
        F.col("b.a_country").alias("country"),
        F.col("b.d").alias("distance_km"),
    )
