"""What is known of each species: how often visits record it, where it may be missing, how far it ranges.

Every report first reduces the observations to counts per cell, visit or position, so that the most
observed species and cells are added up in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbias.functions import geo
from gridbias.session import materialize

EARTH_KM = 6371.0
#: Side of the squares that occupied area is counted in.
SQUARE_KM = 2
#: Areas below this come from rounding: the positions lie on one line.
LEAST_KM2 = 0.001
#: So few points of a species are passed on without looking for corners.
FEW = 50


def is_present() -> Column:
    return F.col("occurrence_status").eqNullSafe("PRESENT")


def reporting_rates(stg: DataFrame) -> DataFrame:
    """Share of the visits to a species' range that recorded it, per species and year.

    A visit is one observer in one cell on one day; anonymous rows and rows without a day make none.
    The range is every cell where a visit of any year recorded the species, so years in which nobody
    found it count with a rate of 0.
    """
    visit = ["grid_cell", "year", "month", "day", "recorded_by"]
    rows = stg.where(F.col("grid_cell").isNotNull() & F.col("day").isNotNull() & (F.col("recorded_by") != "anonymous"))
    seen = materialize(rows.groupBy(*visit, "species").agg(F.max(is_present()).alias("recorded")), "visits")
    visits = seen.select(*visit).distinct().groupBy("grid_cell", "year").agg(F.count(F.lit(1)).alias("visits"))
    found = materialize(seen.where("recorded").groupBy("species", "grid_cell", "year").agg(F.count(F.lit(1)).alias("found")), "found")
    years = visits.groupBy("grid_cell").agg(F.collect_list(F.struct("year", "visits")).alias("years"))
    of_range = found.select("species", "grid_cell").distinct().join(years, "grid_cell").select("species", F.inline("years")) \
        .withColumn("found", F.lit(0).cast("bigint"))
    recorded = found.select("species", "year", F.lit(0).cast("bigint").alias("visits"), "found")
    return (of_range.unionByName(recorded).groupBy("species", "year")
            .agg(F.sum("visits").alias("visits"), F.sum("found").alias("visits_with_species"))
            .withColumn("reporting_rate", F.col("visits_with_species") / F.col("visits")))


def likely_missing(stg: DataFrame, size: int = 5) -> DataFrame:
    """Species recorded in a neighbouring cell but never in the cell itself, for every cell of the world.

    Each count is told to the cell and to those around it in one step, and a species that tells its
    own cell drops out there.  Cells at 180 degrees east and west touch; nothing lies beyond the poles.
    """
    lat, lon = F.col("lat_bin"), F.col("lon_bin")
    inside = lat.between(-90, 90 - size) & lon.between(-180, 180 - size)
    counts = materialize(stg.where(inside).groupBy("lat_bin", "lon_bin", "species").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_present()).alias("present")), "species_counts")
    around = F.array(*[F.struct(F.lit(a * size).alias("north"), F.lit(b * size).alias("east")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    told = counts.where("present > 0").select("*", F.inline(around)).select(
        "species", "present", (lat + F.col("north")).alias("lat_bin"),
        (F.pmod(lon + F.col("east") + 180, F.lit(360)) - 180).cast("int").alias("lon_bin"),
        ((F.col("north") == 0) & (F.col("east") == 0)).alias("own"))
    missing = told.where(inside).groupBy("lat_bin", "lon_bin", "species").agg(
        F.max("own").alias("own"), F.count(F.lit(1)).alias("neighbour_cells"), F.sum("present").alias("neighbour_observations")).where("NOT own")
    cells = counts.groupBy("lat_bin", "lon_bin").agg(F.sum("rows").alias("rows"))
    return missing.join(cells, ["lat_bin", "lon_bin"], "left").select(
        geo.grid_cell_id("lat_bin", "lon_bin").alias("grid_cell"), "species", "neighbour_cells", "neighbour_observations",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("cell_observations"))


def hull(points: np.ndarray) -> np.ndarray:
    """Corners of the smallest convex polygon around points, counter-clockwise (monotone chain)."""
    points = np.unique(points, axis=0)
    if len(points) < 3:
        return points

    def half(ordered: list) -> list:
        chain: list = []
        for x, y in ordered:
            while len(chain) > 1 and (chain[-1][0] - chain[-2][0]) * (y - chain[-2][1]) <= (chain[-1][1] - chain[-2][1]) * (x - chain[-2][0]):
                chain.pop()
            chain.append((x, y))
        return chain[:-1]

    ordered = points.tolist()
    return np.array(half(ordered) + half(ordered[::-1]))


def outer_points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and species the corners around its points; where there are few, all of them."""
    for batch in batches:
        name = batch["species"].dictionary_encode()
        code, points = name.indices.to_numpy(), np.column_stack([batch["x"].to_numpy(), batch["y"].to_numpy()])
        order = np.argsort(code, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(code[order])) + 1)
        kept = [hull(points[g]) if len(g) > FEW else points[g] for g in groups]
        codes = np.repeat([code[g[0]] for g in groups if len(g)], [len(k) for k in kept if len(k)])
        x, y = np.concatenate(kept).T
        yield pa.RecordBatch.from_arrays([name.dictionary.take(pa.array(codes, pa.int64())), pa.array(x), pa.array(y)], names=["species", "x", "y"])


def _area(group: pa.Table) -> pa.Table:
    x, y = hull(np.column_stack([group["x"].to_numpy(), group["y"].to_numpy()])).T
    x, y = x - x[0], y - y[0]
    area = abs(float(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1)))) / 2
    return pa.table({"species": pa.array([group["species"][0].as_py()], pa.string()), "extent_km2": [area if area >= LEAST_KM2 else 0.0]})


def range_size(stg: DataFrame) -> DataFrame:
    """Extent and occupied area of each species on an equal-area plane, from its present observations.

    The extent is the area of the smallest convex polygon around all positions.  A corner of it is the
    northernmost or southernmost position of its longitude, and a corner around any part of the positions
    that it is in, so a species with very many positions sends few to the task that measures it.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = is_present() & lat.between(-90, 90) & lon.between(-180, 180)
    x, y = F.radians(lon) * EARTH_KM, F.sin(F.radians(lat)) * EARTH_KM
    positions = materialize(stg.where(valid).groupBy("species", x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("n")), "positions")
    squares = positions.groupBy("species", F.floor(F.col("x") / SQUARE_KM), F.floor(F.col("y") / SQUARE_KM)).agg(F.sum("n").alias("n"))
    occupied = squares.groupBy("species").agg(F.sum("n").alias("observations"),
                                              (F.count(F.lit(1)) * float(SQUARE_KM ** 2)).alias("occupied_km2"))
    outer = positions.groupBy("species", "x").agg(F.array_distinct(F.array(F.min("y"), F.max("y"))).alias("ends")) \
        .select("species", "x", F.explode("ends").alias("y"))
    corners = outer.mapInArrow(outer_points, "species string, x double, y double")
    extent = corners.groupBy("species").applyInArrow(_area, "species string, extent_km2 double")
    return occupied.join(extent, "species").select("species", "observations", "extent_km2", "occupied_km2")
