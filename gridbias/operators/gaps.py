"""Where sampling is missing: unvisited cells, taxa, years and species.

All reports start from counts per cell and one more attribute, which are small next to the
observations, and complete those counts with the combinations that nobody observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbias.functions import geo
from gridbias.session import materialize


def world_cells(spark, size: int = 5) -> DataFrame:
    """``lat_bin`` and ``lon_bin`` of every cell between the poles and around the globe."""
    columns = 360 // size
    cells = spark.range(180 // size * columns)
    return cells.select((F.floor(F.col("id") / columns) * size - 90).cast("int").alias("lat_bin"),
                        (F.col("id") % columns * size - 180).cast("int").alias("lon_bin"))


def unsampled_cells(stg: DataFrame, boxes: list[tuple], size: int = 5) -> DataFrame:
    """World cells without observations, with the sampling of the up to eight cells around each.

    Cells at 180 degrees east and west touch each other; nothing lies beyond the poles.
    """
    world = world_cells(stg.sparkSession, size)
    sampled = materialize(stg.groupBy("lat_bin", "lon_bin").agg(F.count(F.lit(1)).alias("n"))
                          .join(world, ["lat_bin", "lon_bin"], "left_semi"), "sampled_cells")
    steps = F.explode(F.array(*[F.struct(F.lit(a * size).alias("lat"), F.lit(b * size).alias("lon"))
                                for a in (-1, 0, 1) for b in (-1, 0, 1) if a or b])).alias("step")
    around = sampled.select("lat_bin", "lon_bin", "n", steps).select(
        (F.col("lat_bin") + F.col("step.lat")).alias("lat_bin"),
        (F.pmod(F.col("lon_bin") + F.col("step.lon") + 180, F.lit(360)) - 180).cast("int").alias("lon_bin"), "n")
    neighbours = around.groupBy("lat_bin", "lon_bin").agg(
        F.count(F.lit(1)).alias("sampled_neighbours"), F.sum("n").alias("neighbour_observations"))
    empty = world.join(sampled, ["lat_bin", "lon_bin"], "left_anti").join(neighbours, ["lat_bin", "lon_bin"], "left")
    return empty.select(geo.grid_cell_id("lat_bin", "lon_bin").alias("grid_cell"), "lat_bin", "lon_bin",
                        geo.continent_of("lat_bin", "lon_bin", boxes).alias("continent"),
                        F.coalesce("sampled_neighbours", F.lit(0)).cast("bigint").alias("sampled_neighbours"),
                        F.coalesce("neighbour_observations", F.lit(0)).cast("bigint").alias("neighbour_observations"))


def taxon_gaps(stg: DataFrame) -> DataFrame:
    """Each class in each cell against what the class's and the cell's totals would suggest.

    Only the totals are combined with each other; there are as many as classes and cells.
    """
    counts = materialize(stg.where(F.col("grid_cell").isNotNull() & F.col("taxon_class").isNotNull())
                         .groupBy("taxon_class", "grid_cell").agg(F.count(F.lit(1)).alias("n")), "class_counts")
    classes = counts.groupBy("taxon_class").agg(F.sum("n").alias("of_class"))
    cells = counts.groupBy("grid_cell").agg(F.sum("n").alias("of_cell"))
    total = counts.agg(F.sum("n").alias("total"))
    pairs = cells.crossJoin(F.broadcast(total)).crossJoin(classes)
    expected = F.col("of_class").cast("double") * F.col("of_cell") / F.col("total")
    return (pairs.join(counts, ["taxon_class", "grid_cell"], "left")
            .select("taxon_class", "grid_cell", F.coalesce("n", F.lit(0)).cast("bigint").alias("observations"), expected.alias("expected"))
            .withColumn("ratio", F.col("observations") / F.col("expected")))


def cell_trend(stg: DataFrame) -> DataFrame:
    """Observations of each cell in every year since its first, and the slope of a straight line through them.

    The slope comes from the observed years alone: years without observations only add to the number
    of years, so they are created for the output and not before.
    """
    years = materialize(stg.where(F.col("grid_cell").isNotNull()).groupBy("grid_cell", "year")
                        .agg(F.count(F.lit(1)).alias("n")), "cell_years")
    latest = years.agg(F.max("year").alias("latest"))
    cells = years.groupBy("grid_cell").agg(
        F.min("year").alias("first"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("year")).alias("moment"),
        F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("by_year")).crossJoin(F.broadcast(latest))
    number = (F.col("latest") - F.col("first") + 1).cast("double")
    middle = (F.col("latest") + F.col("first")) / F.lit(2.0)
    spread = number * (number * number - 1) / 12
    slope = F.when(number > 1, (F.col("moment") - F.col("n") * middle) / spread)
    return cells.select("grid_cell", "by_year", slope.alias("slope"), F.explode(F.sequence("first", "latest")).alias("year")).select(
        "grid_cell", "year", F.coalesce(F.col("by_year")[F.col("year")], F.lit(0)).cast("bigint").alias("observations"), "slope")


def species_completeness(stg: DataFrame) -> DataFrame:
    """Estimated species of each cell (Chao1, bias-corrected) from those seen once and twice."""
    seen = stg.where(F.col("grid_cell").isNotNull()).groupBy("grid_cell", "species").agg(F.count(F.lit(1)).alias("n"))
    cells = seen.groupBy("grid_cell").agg(
        F.sum("n").cast("bigint").alias("total_observations"), F.count("species").alias("unique_species"),
        F.count_if(F.col("n") == 1).alias("singletons"), F.count_if(F.col("n") == 2).alias("doubletons"))
    once, twice = F.col("singletons"), F.col("doubletons")
    estimate = F.col("unique_species") + once * (once - 1) / (2.0 * (twice + 1))
    return cells.withColumn("estimated_species", estimate) \
        .withColumn("completeness_pct", 100.0 * F.col("unique_species") / F.col("estimated_species"))


def species_range_coverage(stg: DataFrame, categories: DataFrame) -> DataFrame:
    """Cells of each species, and how many of them are severely undersampled.

    ``categories`` holds ``grid_cell`` and ``bias_category`` over all species.  Observations are
    reduced to one row for each species and cell before the join.
    """
    ranges = stg.where(F.col("grid_cell").isNotNull()).groupBy("species", "grid_cell").agg(F.count(F.lit(1)).alias("n"))
    thin = F.col("bias_category") == "Severely undersampled"
    return (ranges.join(categories.select("grid_cell", "bias_category"), "grid_cell").groupBy("species")
            .agg(F.sum("n").cast("bigint").alias("total_observations"), F.count(F.lit(1)).alias("cells"),
                 F.count_if(thin).alias("undersampled_cells"))
            .withColumn("undersampled_share_pct", 100.0 * F.col("undersampled_cells") / F.col("cells")))
