"""Per-cell sampling metrics, global statistics, ranks, categories and reports.

The fact is aggregated once per cell (map-side partial aggregation absorbs hot cells); the
cell table is then written once to shared storage, and everything downstream works on that
small table.  Ranks are computed from the histogram of counts rather than by sorting cells
on one partition, and the one-row global statistics enter as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridbias.functions import calendar
from gridbias.schemas import CATEGORIES
from gridbias.session import materialize

CELL_ATTRIBUTES = ["geo_key", "grid_cell", "lat_bin", "lon_bin", "country", "continent",
                   "hemisphere", "grid_label"]
COVERAGE = ["total_observations", "unique_species", "unique_observers", "first_year", "last_year"]
STATS = ["p25", "p50", "p75", "global_avg", "global_std", "global_total"]
BIAS_METRICS_COLUMNS = (CELL_ATTRIBUTES + COVERAGE
                        + ["pct_of_global", "obs_per_observer", "undersampled_rank",
                           "oversampled_rank", "undersampled_rank_in_continent", "bias_category"]
                        + STATS)


def coverage_by(df: DataFrame, group: list[str], species: str = "species_key",
                observer: str = "recorded_by", year: str | None = "year") -> DataFrame:
    """Rows, distinct species, distinct observers and year span per group."""
    aggs = [F.count(F.lit(1)).alias("total_observations"),
            F.count_distinct(species).alias("unique_species"),
            F.count_distinct(observer).alias("unique_observers")]
    if year:
        aggs += [F.min(year).alias("first_year"), F.max(year).alias("last_year")]
    return df.groupBy(*group).agg(*aggs)


def cell_table(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Coverage of every sampled cell with its geography attributes, materialized once."""
    counts = coverage_by(fact.select("geo_key", "species_key", "recorded_by", "year"), ["geo_key"])
    cells = counts.join(geography.select(*CELL_ATTRIBUTES), "geo_key")
    return materialize(cells.select(*CELL_ATTRIBUTES, *COVERAGE), "cells")


def cell_coverage(cells: DataFrame) -> DataFrame:
    return cells.select("geo_key", "grid_cell", *COVERAGE)


def global_stats(cells: DataFrame, count_col: str = "total_observations") -> DataFrame:
    """Exact interpolated quartiles, mean, sample deviation, total and number of cells."""
    c = F.col(count_col)
    return cells.agg(
        F.count(F.lit(1)).cast("bigint").alias("cells"),
        F.percentile(c, [0.25, 0.5, 0.75]).alias("_q"),
        F.avg(c).alias("global_avg"),
        F.stddev_samp(c).alias("global_std"),
        F.sum(c).cast("bigint").alias("global_total"),
    ).select("cells", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
             F.col("_q")[2].alias("p75"), "global_avg", "global_std", "global_total")


def stats_literals(stats: DataFrame) -> dict[str, Column]:
    """The one-row statistics as typed literal columns."""
    row = stats.first()
    types = {"p25": "double", "p50": "double", "p75": "double", "global_avg": "double",
             "global_std": "double", "global_total": "bigint", "cells": "bigint"}
    values = row.asDict() if row is not None else {k: None for k in types}
    return {k: F.lit(values.get(k)).cast(t) for k, t in types.items()}


def rank_from_histogram(cells: DataFrame, count_col: str, partition: list[str]) -> DataFrame:
    """Competition ranks (ties share, gaps follow) from counts of each distinct value.

    Only the distinct counts are ordered, so the work grows with distinct values, not cells:
    d distinct positive counts sum to at least d(d+1)/2 observations, so d never exceeds
    sqrt(2 * observations) (about a million for 5e11 rows), whatever the grid size.
    """
    hist = cells.groupBy(*partition, count_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition).orderBy(count_col)
    below = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("_n").over(Window.partitionBy(*partition))
    upto = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hist.select(*partition, count_col,
                       (below + 1).cast("int").alias("_under"),
                       (total - upto + 1).cast("int").alias("_over"))


def sampling_ranks(cells: DataFrame, count_col: str = "total_observations") -> DataFrame:
    ranks = rank_from_histogram(cells, count_col, [])
    return (cells.select("geo_key", count_col).join(ranks, count_col)
            .select("geo_key", count_col, F.col("_under").alias("undersampled_rank"),
                    F.col("_over").alias("oversampled_rank")))


def rank_in_continent(cells: DataFrame, count_col: str = "total_observations") -> DataFrame:
    ranks = rank_from_histogram(cells, count_col, ["continent"])
    return (cells.select("geo_key", "continent", count_col)
            .join(ranks, ["continent", count_col])
            .select("geo_key", "continent", count_col,
                    F.col("_under").alias("undersampled_rank_in_continent")))


def rounded_ratio(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places, exactly.

    Integer arithmetic on DECIMAL(38,0) avoids double rounding: for non-negative inputs the
    result is floor((2 * factor * 10^scale * num + den) / (2 * den)) / 10^scale.
    NULL when ``den`` is 0 or NULL.
    """
    mult = 2 * factor * 10 ** scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    top = (n * F.lit(mult) + d).cast("decimal(38,0)")
    bottom = (d * F.lit(2)).cast("decimal(38,0)")
    # Exact floor division: subtract the remainder so the quotient is an integer.
    whole = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    return F.when(den != 0, whole.cast("double") / F.lit(float(10 ** scale)))


def pct_of_global(count: Column, total: Column) -> Column:
    return rounded_ratio(count, total, 4, factor=100)


def obs_per_observer(count: Column, observers: Column) -> Column:
    return rounded_ratio(count, observers, 2)


def bias_category(count: Column, p25: Column, p50: Column, p75: Column) -> Column:
    """Quartile category; equal quartiles leave the category between them empty."""
    return (F.when(count <= p25, "Severely undersampled")
            .when(count <= p50, "Moderately undersampled")
            .when(count <= p75, "Near average")
            .otherwise("Oversampled"))


def zscore(count: Column, avg: Column, std: Column) -> Column:
    return F.when(std.isNotNull() & (std != 0), (count - avg) / std)


def bias_metrics(cells: DataFrame) -> DataFrame:
    """The flagship per-cell table: coverage, share, ranks, category and global stats.

    Ranks join back on the count value (and continent), never on the cell key, so the same
    code also serves inputs where a cell key repeats.
    """
    s = stats_literals(global_stats(cells))
    t_name = "total_observations"
    glob = rank_from_histogram(cells, t_name, []).select(
        t_name, F.col("_under").alias("undersampled_rank"), F.col("_over").alias("oversampled_rank"))
    cont = rank_from_histogram(cells, t_name, ["continent"]).select(
        "continent", t_name, F.col("_under").alias("undersampled_rank_in_continent"))
    t = F.col(t_name)
    return (cells.join(glob, t_name).join(cont, ["continent", t_name])
            .select(*CELL_ATTRIBUTES, *COVERAGE,
                    pct_of_global(t, s["global_total"]).alias("pct_of_global"),
                    obs_per_observer(t, F.col("unique_observers")).alias("obs_per_observer"),
                    "undersampled_rank", "oversampled_rank", "undersampled_rank_in_continent",
                    bias_category(t, s["p25"], s["p50"], s["p75"]).alias("bias_category"),
                    *[s[k].alias(k) for k in STATS]))


def _lineage_counts(species_coded: DataFrame) -> DataFrame:
    return species_coded.groupBy("species_key").agg(F.count(F.lit(1)).alias("_lineages"))


def cells_as_coded(fact: DataFrame, species_coded: DataFrame, geo_coded: DataFrame) -> DataFrame:
    """Cell rows as the fan-out join of the fact with repeated dimension keys yields them.

    Joining the fact to a geography dimension with one row per (cell, country, province)
    and a species dimension with one row per (species, lineage) repeats each observation
    once per matching pair; grouped by cell and country, the count becomes
    provinces(cell, country) x sum over the cell's observations of lineages(species).
    That product is computed from aggregates, so the multiplied rows are never built;
    distinct counts and the year span are those of the whole cell.
    """
    lineages = _lineage_counts(species_coded)
    weight = (fact.groupBy("geo_key", "species_key").agg(F.count(F.lit(1)).alias("_n"))
              .join(lineages, "species_key")
              .groupBy("geo_key").agg(F.sum(F.col("_n") * F.col("_lineages")).alias("_w")))
    base = coverage_by(fact.select("geo_key", "species_key", "recorded_by", "year"), ["geo_key"])
    provinces = geo_coded.groupBy(*CELL_ATTRIBUTES).agg(F.count(F.lit(1)).alias("_p"))
    cells = (provinces.join(weight, "geo_key").join(base, "geo_key")
             .withColumn("total_observations", (F.col("_p") * F.col("_w")).cast("bigint")))
    return materialize(cells.select(*CELL_ATTRIBUTES, *COVERAGE), "cells_as_coded")


def _distinct_by_place(fact: DataFrame, cells: DataFrame, place: list[str], value: str, name: str) -> DataFrame:
    """Distinct ``value``s per month and place, where a cell belongs to each place it has a row for.

    All cells of a value's month are brought together before they are repeated for their places, so the
    repeated rows are reduced where they arise and never travel.  The grid bounds the number of cells.
    """
    seen = fact.groupBy("year", "month", value).agg(F.collect_set("geo_key").alias("_cells"))
    found = (seen.select("year", "month", value, F.explode("_cells").alias("geo_key"))
             .join(F.broadcast(cells.select("geo_key", *place)), "geo_key")
             .groupBy("year", "month", value).agg(F.collect_set(F.struct(*place)).alias("_places")))
    return (found.select("year", "month", value, F.explode("_places").alias("_place")).select("year", "month", value, "_place.*")
            .groupBy("year", "month", *place).agg(F.count(value).alias(name)))


def monthly_distribution_as_coded(fact: DataFrame, species_coded: DataFrame,
                                  geo_coded: DataFrame) -> DataFrame:
    """Monthly distribution with the fan-out of repeated geography and species keys.

    Each observation counts once per (province row of its cell's country) and per lineage
    row of its species; distinct species and observers are unaffected by the repeats.
    """
    lineages = _lineage_counts(species_coded)
    per_cell = (fact.select("year", "month", "geo_key", "species_key")
                .join(lineages, "species_key")
                .groupBy("year", "month", "geo_key").agg(F.sum("_lineages").alias("_w")))
    place = ["continent", "country", "hemisphere"]
    provinces = geo_coded.groupBy("geo_key", *place).agg(F.count(F.lit(1)).alias("_p"))
    keys = ["year", "month", *place]
    counts = (per_cell.join(provinces, "geo_key")
              .groupBy(*keys).agg(F.sum(F.col("_p") * F.col("_w")).cast("bigint").alias("observations")))
    species = _distinct_by_place(fact, provinces, place, "species_key", "species_richness")
    observers = _distinct_by_place(fact, provinces, place, "recorded_by", "active_observers")
    return (counts.join(species, keys).join(observers, keys)
            .select("year", "month", calendar.month_name("month").alias("month_name"),
                    calendar.season("month").alias("season"), *place, "observations",
                    "species_richness", "active_observers"))


def with_zscore(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("sampling_zscore", zscore(
        F.col("total_observations"), F.col("global_avg"), F.col("global_std")))


def sampling_zscore(cells: DataFrame) -> DataFrame:
    s = stats_literals(global_stats(cells))
    return cells.select("geo_key", "grid_cell", "total_observations",
                        zscore(F.col("total_observations"), s["global_avg"], s["global_std"])
                        .alias("sampling_zscore"))


def most_undersampled(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` least sampled cells (ties by cell id) with their standard scores."""
    top = (with_zscore(metrics).orderBy("total_observations", "grid_cell").limit(k))
    w = Window.orderBy("total_observations", "grid_cell")
    return top.select(F.row_number().over(w).alias("position"), "geo_key", "grid_cell",
                      "continent", "total_observations", "sampling_zscore", "bias_category")


def undersampled_in_each_continent(metrics: DataFrame, k: int = 3) -> DataFrame:
    return (metrics.where(F.col("undersampled_rank_in_continent") <= k)
            .select("continent", "undersampled_rank_in_continent", "geo_key", "grid_cell",
                    "total_observations"))


def category_by_continent(metrics: DataFrame) -> DataFrame:
    return (metrics.groupBy("continent", "bias_category")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.sum("total_observations").cast("bigint").alias("observations")))


BAND_CUTS = (6, 27, 500)


def bias_bands(cells: DataFrame, cuts: tuple[int, int, int] = BAND_CUTS) -> DataFrame:
    """Cells and observations in four bands on fixed inclusive cut-offs; all bands listed."""
    t = F.col("total_observations")
    a, b, c = cuts
    band = bias_category(t, F.lit(a), F.lit(b), F.lit(c))
    tagged = cells.select(band.alias("band"), t)
    aggs = []
    for i, name in enumerate(CATEGORIES):
        aggs += [F.count_if(F.col("band") == name).alias(f"c{i}"),
                 F.coalesce(F.sum(F.when(F.col("band") == name, t)), F.lit(0)).alias(f"o{i}")]
    one = tagged.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("band"), F.col(f"c{i}").cast("bigint").alias("cells"),
                 F.col(f"o{i}").cast("bigint").alias("observations"))
        for i, name in enumerate(CATEGORIES)])).alias("b")).select("b.*")


def continent_density(cells: DataFrame) -> DataFrame:
    per = cells.groupBy("continent").agg(
        F.sum("total_observations").cast("bigint").alias("observations"),
        F.count(F.lit(1)).cast("bigint").alias("cells"))
    total = F.sum("observations").over(Window.partitionBy())
    return per.select("continent", "observations", "cells",
                      (F.col("observations") / F.col("cells")).alias("mean_per_cell"),
                      (F.col("observations") * 100.0 / total).alias("share_pct"))


def _monthly_input(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Fact rows with the cell's continent, country and hemisphere and calendar names.

    Month name and season are functions of the month, so only the geography dimension
    (bounded by the grid) is joined; distinct species are counted by key, which maps one to
    one to the species name.
    """
    geo = geography.select("geo_key", "continent", "country", "hemisphere")
    return (fact.select("geo_key", "year", "month", "species_key", "recorded_by")
            .join(geo, "geo_key")
            .withColumn("month_name", calendar.month_name("month"))
            .withColumn("season", calendar.season("month")))


def monthly_distribution(fact: DataFrame, geography: DataFrame) -> DataFrame:
    keys = ["year", "month", "month_name", "season", "continent", "country", "hemisphere"]
    return (_monthly_input(fact, geography).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct("species_key").alias("species_richness"),
                 F.count_distinct("recorded_by").alias("active_observers")))


def monthly_by_continent(fact: DataFrame, geography: DataFrame) -> DataFrame:
    keys = ["year", "month", "month_name", "season", "continent"]
    return (_monthly_input(fact, geography).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct("species_key").alias("species_richness"),
                 F.count_distinct("recorded_by").alias("active_observers")))


def ordered_monthly_report(monthly: DataFrame) -> DataFrame:
    """Monthly rows with their 1-based place in report order.

    The place is the row's number within its (year, month), partitioned by month so it
    spreads over the cluster, plus the number of rows of all earlier months.  Only the
    per-month sizes, at most 12 per calendar year, are ordered globally.
    """
    order = ["year", "month", "continent", "country", "hemisphere"]
    within = Window.partitionBy("year", "month").orderBy(
        *[F.col(c).asc() for c in ("continent", "country", "hemisphere")])
    ranked = monthly.withColumn("_rn", F.row_number().over(within))
    sizes = monthly.groupBy("year", "month").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("year", "month",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (ranked.join(offsets, ["year", "month"])
            .select((F.col("_off") + F.col("_rn")).cast("int").alias("position"), *order,
                    "observations", "species_richness", "active_observers"))


def cell_country_coverage(stg: DataFrame) -> DataFrame:
    """Coverage split by each record's own cleaned country."""
    return (stg.groupBy("grid_cell", "country")
            .agg(F.count(F.lit(1)).alias("total_observations"),
                 F.count_distinct("species").alias("unique_species"),
                 F.count_distinct("recorded_by").alias("unique_observers")))


def sampling_effort_by_decade(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Per decade and continent: observations, sampled cells, species and observers.

    Shows how coverage shifted over time; cells, species and observers are counted directly
    at this grain.
    """
    geo = geography.select("geo_key", "continent")
    rows = (fact.select("geo_key", "species_key", "recorded_by", calendar.decade("year").alias("decade"))
            .join(geo, "geo_key"))
    return rows.groupBy("decade", "continent").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("geo_key").alias("cells"),
        F.count_distinct("species_key").alias("species"),
        F.count_distinct("recorded_by").alias("observers"))


def basis_of_record_mix(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Per continent and basis of record: observations and their share of the continent."""
    geo = geography.select("geo_key", "continent")
    per = (fact.select("geo_key", "basis_of_record").join(geo, "geo_key")
           .groupBy("continent", "basis_of_record").agg(F.count(F.lit(1)).alias("observations")))
    total = F.sum("observations").over(Window.partitionBy("continent"))
    return per.select("continent", "basis_of_record", "observations",
                      (F.col("observations") * 100.0 / total).alias("share_pct"))


def observer_concentration(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Per cell: observations, observers and the share made by its most active named observer.

    Anonymous records may come from many people, so they are no observer; their share stands apart.

    A cell whose coverage rests on one person is fragile even when its count looks healthy.
    Observations are first counted per (cell, observer), so a busy cell reaches the final
    step as one row per observer, never as raw rows.
    """
    per = fact.groupBy("geo_key", "recorded_by").agg(F.count(F.lit(1)).alias("_n"))
    named = F.when(F.col("recorded_by") != "anonymous", F.col("_n"))
    per_cell = per.groupBy("geo_key").agg(
        F.sum("_n").cast("bigint").alias("total_observations"),
        F.count(named).cast("bigint").alias("unique_observers"),
        F.coalesce(F.max(named), F.lit(0)).cast("bigint").alias("top_observer_observations"),
        (F.lit(1) - F.coalesce(F.sum(named), F.lit(0)) / F.sum("_n")).alias("anonymous_share"))
    return (per_cell.join(geography.select("geo_key", "grid_cell", "continent"), "geo_key")
            .select("geo_key", "grid_cell", "continent", "total_observations", "unique_observers",
                    "top_observer_observations",
                    (F.col("top_observer_observations") / F.col("total_observations"))
                    .alias("top_observer_share"), "anonymous_share"))


def institution_concentration(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Per cell: observations, publishing institutions and the share of the largest one.

    Separates spatial bias from publisher bias: a well-covered cell fed by one institution
    reflects that publisher's programme more than general sampling effort.  Counts are taken
    per (cell, institution) first; records without an institution count
    as observations, not as a publisher.
    """
    per = fact.groupBy("geo_key", "institution_code").agg(F.count(F.lit(1)).alias("_n"))
    known = F.when(F.col("institution_code").isNotNull(), F.col("_n"))
    per_cell = per.groupBy("geo_key").agg(
        F.sum("_n").cast("bigint").alias("total_observations"),
        F.count(known).cast("bigint").alias("institutions"),
        F.coalesce(F.max(known), F.lit(0)).cast("bigint").alias("top_institution_observations"))
    return (per_cell.join(geography.select("geo_key", "grid_cell", "continent"), "geo_key")
            .select("geo_key", "grid_cell", "continent", "total_observations", "institutions",
                    "top_institution_observations",
                    (F.col("top_institution_observations") / F.col("total_observations"))
                    .alias("top_institution_share")))


def seasonal_coverage_gaps(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Per cell: how many calendar months have observations, and which months have none.

    Shows where coverage is seasonal rather than spatial: a cell sampled only in the breeding
    season can look well covered by its count.  The month set of a cell has at most 12
    members, so gathering it per cell is bounded.
    """
    months = fact.select("geo_key", "month").distinct()
    per_cell = months.groupBy("geo_key").agg(F.collect_set("month").alias("_seen"))
    missing = F.filter(F.sequence(F.lit(1), F.lit(12)), lambda m: ~F.array_contains(F.col("_seen"), m))
    return (per_cell.join(geography.select("geo_key", "grid_cell", "continent"), "geo_key")
            .select("geo_key", "grid_cell", "continent",
                    F.size("_seen").cast("bigint").alias("months_observed"),
                    F.array_join(F.transform(missing, lambda m: m.cast("string")), ",")
                    .alias("missing_months")))
