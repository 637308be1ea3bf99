"""Coverage for very large inputs and at several grid resolutions.

Distinct counts use mergeable HLL sketches (exact while a sketch is still in its list
mode, a few percent error beyond), quartiles a bounded-error quantile sketch; both combine
partial results map-side, so hot cells never concentrate raw rows in one task.  The
multi-resolution report counts once at the finest grid and rolls the per-cell distinct
pairs up to the coarser grids, instead of re-reading the rows once per grid size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbias.functions.geo import grid_bin

HLL_LG_K = 14           # 2^14 buckets: about 0.8% relative standard error
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000


def approx_distinct(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def approx_cell_coverage(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Per cell: exact rows and year span, sketched distinct species and observers."""
    counts = fact.groupBy("geo_key").agg(
        F.count(F.lit(1)).alias("total_observations"),
        approx_distinct("species_key").alias("unique_species"),
        approx_distinct("recorded_by").alias("unique_observers"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return (counts.join(geography.select("geo_key", "grid_cell"), "geo_key")
            .select("geo_key", "grid_cell", "total_observations", "unique_species",
                    "unique_observers", "first_year", "last_year"))


def approx_cell_quartiles(silver: DataFrame, size: int = 1) -> DataFrame:
    """Exact number of cells and approximate quartiles of rows per cell on a fine grid."""
    per_cell = (silver.select(grid_bin("decimalLatitude", size).alias("la"),
                              grid_bin("decimalLongitude", size).alias("lo"))
                .groupBy("la", "lo").agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return per_cell.agg(F.count(F.lit(1)).cast("bigint").alias("cells"), q.alias("_q")).select(
        "cells", F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"), F.col("_q")[2].cast("double").alias("p75"))


GRID_SIZES = (1, 2, 5, 10)


def multi_resolution_coverage(silver: DataFrame, sizes=GRID_SIZES) -> DataFrame:
    """Rows, distinct species and distinct observers per cell at every grid size.

    The finest grid must divide every other size, so each coarse bin is the coarse bin of
    a fine bin: floor(floor(x / f) * f / g) * g == floor(x / g) * g.
    """
    fine = min(sizes)
    if any(s % fine for s in sizes):
        raise ValueError("every grid size must be a multiple of the smallest")
    base = silver.select(grid_bin("decimalLatitude", fine).alias("la"),
                         grid_bin("decimalLongitude", fine).alias("lo"),
                         "species", "observer_key")
    # One row per cell and value, whose kind tells what it is; plain rows have none.
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in
                                ((0, F.lit(None).cast("string")), (1, F.col("species")), (2, F.col("observer_key")))])).alias("what")
    pairs = base.select("la", "lo", kinds).groupBy("la", "lo", "what").agg(F.count(F.lit(1)).alias("n"))
    g = F.col("grid_size")
    sizes_of = F.explode(F.array(*[F.lit(s) for s in sizes])).alias("grid_size")
    coarse = pairs.select(sizes_of, "la", "lo", "what", "n").select(
        "grid_size", (F.floor(F.col("la") / g) * g).cast("int").alias("lat_bin"),
        (F.floor(F.col("lo") / g) * g).cast("int").alias("lon_bin"), "what", "n")
    keys = ["grid_size", "lat_bin", "lon_bin"]
    distinct = coarse.groupBy(*keys, "what").agg(F.sum("n").alias("n"))
    kind, valued = F.col("what.kind"), F.col("what.value").isNotNull()
    return distinct.groupBy(*keys).agg(
        F.sum(F.when(kind == 0, F.col("n"))).cast("bigint").alias("total_observations"),
        F.count_if((kind == 1) & valued).alias("unique_species"),
        F.count_if((kind == 2) & valued).alias("unique_observers"))
