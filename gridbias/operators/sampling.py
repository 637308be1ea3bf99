"""A spatially balanced random sample of observations.

Every observation gets a number from a hash of its id and a seed, so the draw doesn't depend on the
order of the data.  A cell's sample are its observations with the smallest numbers.  Which numbers
those are follows from counts per cell and range of numbers, so an oversampled cell is cut down
where its rows are read; only the range that the quota divides is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that a cell's numbers are counted in.
RANGES = 16_384


def balanced_observations(stg: DataFrame, seed: int = 42) -> DataFrame:
    """Up to the median number of observations per cell, drawn without replacement, each with its weight.

    Cells with fewer observations are complete.  The weights of a cell add up to its observations.
    """
    draw = F.xxhash64(F.col("occurrence_id"), F.lit(seed))
    rows = stg.where(F.col("grid_cell").isNotNull()).select(
        "occurrence_id", "species", "grid_cell", "year", "month", draw.alias("draw"), F.pmod(draw, F.lit(RANGES)).alias("range"))
    counts = rows.groupBy("grid_cell", "range").agg(F.count(F.lit(1)).alias("n"))
    cells = counts.groupBy("grid_cell").agg(F.sum("n").alias("rows"))
    quota = cells.agg(F.floor(F.percentile("rows", 0.5)).alias("quota"))
    before = Window.partitionBy("grid_cell").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("grid_cell")
    cut = (counts.withColumns({"earlier": F.coalesce(F.sum("n").over(before), F.lit(0)), "rows": F.sum("n").over(whole)})
           .crossJoin(F.broadcast(quota)).where("earlier < quota AND earlier + n >= least(rows, quota)")
           .select("grid_cell", "rows", F.col("range").alias("last_range"), (F.least("rows", "quota") - F.col("earlier")).alias("left"),
                   F.least("rows", "quota").alias("drawn")))
    kept = rows.join(cut, "grid_cell").where("range <= last_range")
    place = F.row_number().over(Window.partitionBy("grid_cell").orderBy("draw", "occurrence_id"))
    edge = kept.where("range = last_range").withColumn("place", place).where("place <= left").drop("place")
    columns = ["occurrence_id", "species", "grid_cell", "year", "month", (F.col("rows") / F.col("drawn")).alias("weight")]
    return kept.where("range < last_range").unionByName(edge).select(*columns)
