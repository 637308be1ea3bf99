"""Star schema: species, geography and date dimensions and the observation fact.

Keys are MD5 hashes of the natural keys, so the fact computes its keys from its own columns
instead of joining the dimensions: building the fact needs no shuffle at all, and each key
exists in its dimension by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridbias import schemas
from gridbias.functions import calendar, geo, keys


def _most_common(df: DataFrame, group: list[str], choice: list[str]) -> DataFrame:
    """Per ``group``, the ``choice`` tuple found in most rows; ties to the smallest tuple
    (field by field as text, NULL after any value).

    Rows are first counted per (group, choice), which map-side combining shrinks to the
    distinct tuples, so a hot group never reaches one task as raw rows.
    """
    counted = df.groupBy(*group, *choice).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(
        F.col("_n").desc(), *[F.col(c).asc_nulls_last() for c in choice])
    return (counted.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn", "_n"))


def dim_species(stg: DataFrame) -> DataFrame:
    """One row per non-NULL species with its most common lineage."""
    picked = _most_common(stg.where(F.col("species").isNotNull()), ["species"], schemas.LINEAGE)
    return picked.select(keys.species_key("species").alias("species_key"), "species",
                         *schemas.LINEAGE)


def dim_species_as_coded(stg: DataFrame) -> DataFrame:
    """One row per distinct species and lineage, so a species key repeats across lineages."""
    return (stg.where(F.col("species").isNotNull())
            .select("species", *schemas.LINEAGE).distinct()
            .select(keys.species_key("species").alias("species_key"), "species", *schemas.LINEAGE))


def _cell_attributes(df: DataFrame, boxes: list[tuple]) -> DataFrame:
    return (df.withColumn("hemisphere", F.when(F.col("lat_bin") >= 0, "Northern").otherwise("Southern"))
              .withColumn("continent", geo.continent_of("lat_bin", "lon_bin", boxes))
              .withColumn("grid_label", geo.grid_label("lat_bin", "lon_bin"))
              .withColumn("geo_key", keys.geo_key("grid_cell")))


GEO_COLUMNS = ["geo_key", "grid_cell", "lat_bin", "lon_bin", "country", "state_province",
               "hemisphere", "continent", "grid_label"]


def dim_geography(stg: DataFrame, boxes: list[tuple]) -> DataFrame:
    """One row per grid cell, labelled with its most common (country, province)."""
    picked = _most_common(stg.where(F.col("grid_cell").isNotNull()),
                          ["grid_cell", "lat_bin", "lon_bin"], ["country", "state_province"])
    return _cell_attributes(picked, boxes).select(*GEO_COLUMNS)


def dim_geography_as_coded(stg: DataFrame, boxes: list[tuple]) -> DataFrame:
    """One row per distinct (cell, country, province): the cell key repeats."""
    cells = (stg.where(F.col("grid_cell").isNotNull())
             .select("grid_cell", "lat_bin", "lon_bin", "country", "state_province").distinct())
    return _cell_attributes(cells, boxes).select(*GEO_COLUMNS)


def dim_date(stg: DataFrame, years: tuple[int, int] = (1900, 2026)) -> DataFrame:
    """One row per observed (year, month) with month name, season, decade and key."""
    lo, hi = years
    ym = (stg.where(F.col("year").between(lo, hi) & F.col("month").between(1, 12))
          .select("year", "month").distinct())
    return ym.select(
        keys.date_key("year", "month").alias("date_key"), "year", "month",
        calendar.month_name("month").alias("month_name"),
        calendar.season("month").alias("season"),
        calendar.decade("year").alias("decade"))


FACT_COLUMNS = ["occurrence_id", "species_key", "geo_key", "date_key", "recorded_by",
                "institution_code", "basis_of_record", "occurrence_status", "latitude",
                "longitude", "year", "month", "observation_count"]


def fact_observations(stg: DataFrame) -> DataFrame:
    """One row per staged occurrence with its three hashed keys; a narrow projection.

    No row is dropped: without a species, cell or date its key is NULL, for the not-null checks to report.
    Staged rows may lack columns that the caller doesn't need; the fact then lacks them too.
    """
    has_date = F.col("year").between(1900, 2026) & F.col("month").between(1, 12)
    made = {"species_key": (["species"], keys.species_key("species")), "geo_key": (["grid_cell"], keys.geo_key("grid_cell")),
            "date_key": (["year", "month"], F.when(has_date, keys.date_key("year", "month"))), "observation_count": ([], F.lit(1))}
    found = {c: made.get(c, ([c], F.col(c))) for c in FACT_COLUMNS}
    return stg.select(*[value.alias(c) for c, (needs, value) in found.items() if set(needs) <= set(stg.columns)])


STAR_COLUMNS = ["occurrence_id", "species", "grid_cell", "lat_bin", "lon_bin", "continent",
                "country", "hemisphere", "year", "month", "month_name", "season", "recorded_by"]


def star_join(fact: DataFrame, species: DataFrame, geography: DataFrame,
              dates: DataFrame) -> DataFrame:
    """Inner-join the fact to the three dimensions on their keys.

    The geography and date dimensions are bounded by the grid and the calendar; the species
    dimension grows with the data, so the join strategy is left to the planner, which
    broadcasts it only when its measured size is small.
    """
    geo_cols = geography.select("geo_key", "grid_cell", "lat_bin", "lon_bin", "continent",
                                "country", "hemisphere")
    date_cols = dates.select("date_key", "month_name", "season")
    sp = species.select("species_key", "species")
    return (fact.select("occurrence_id", "species_key", "geo_key", "date_key", "year", "month",
                        "recorded_by")
            .join(geo_cols, "geo_key")
            .join(date_cols, "date_key")
            .join(sp, "species_key")
            .select(*STAR_COLUMNS))


def species_lineage_conflicts(stg: DataFrame) -> DataFrame:
    """Species whose staged rows carry more than one distinct lineage (NULL is a value)."""
    per_lineage = (stg.where(F.col("species").isNotNull())
                   .groupBy("species", *schemas.LINEAGE).agg(F.count(F.lit(1)).alias("_n")))
    return (per_lineage.groupBy("species")
            .agg(F.count(F.lit(1)).alias("lineages"), F.sum("_n").cast("bigint").alias("rows"))
            .where(F.col("lineages") > 1))


def multi_country_cells(stg: DataFrame) -> DataFrame:
    """Cells whose staged rows span more than one (country, province) pair."""
    per_pair = (stg.where(F.col("grid_cell").isNotNull())
                .groupBy("grid_cell", "country", "state_province")
                .agg(F.count(F.lit(1)).alias("_n")))
    per_country = per_pair.groupBy("grid_cell", "country").agg(F.sum("_n").alias("_n"))
    countries = per_country.groupBy("grid_cell").agg(F.count(F.lit(1)).alias("countries"))
    pairs = per_pair.groupBy("grid_cell").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("_n").cast("bigint").alias("rows"))
    return (pairs.where(F.col("pairs") > 1).join(countries, "grid_cell")
            .select("grid_cell", "countries", "pairs", "rows"))
