"""Raw documents to bronze, silver and staging.

Bronze keeps every stored document with its numbers coerced; silver keeps the first stored
valid version of each occurrence with grid and cleaned attributes; staging renames silver to
warehouse names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridbias import schemas
from gridbias.functions import geo, text
from gridbias.functions.parsing import decimal_or_null, int_or_null

YEAR_RANGE = (1900, 2026)


def coerce_numeric(docs: DataFrame) -> DataFrame:
    """Coordinates by the decimal rule and date parts by the integer rule, in place."""
    out = docs
    for name in schemas.DOUBLE_FIELDS:
        out = out.withColumn(name, decimal_or_null(name))
    for name in schemas.INT_FIELDS:
        out = out.withColumn(name, int_or_null(name))
    return out


def raw_to_bronze(docs: DataFrame) -> DataFrame:
    """Keep the 19 record fields plus load time and store id, with numbers coerced.

    Nothing is filtered or deduplicated, so the row count equals the collection's.
    """
    return coerce_numeric(docs.select(*schemas.BRONZE_COLUMNS))


def quality_predicates(years: tuple[int, int] = YEAR_RANGE) -> dict:
    """The six silver rules, by name, as boolean columns (NULL counts as failing)."""
    lo, hi = years
    return {
        "latitude_null": F.col("decimalLatitude").isNull(),
        "longitude_null": F.col("decimalLongitude").isNull(),
        "species_null": F.col("species").isNull(),
        "year_null": F.col("year").isNull(),
        "year_out_of_range": F.col("year").isNotNull() & ~F.col("year").between(lo, hi),
        "month_invalid": F.col("month").isNull() | ~F.col("month").between(1, 12),
    }


def passes_quality(years: tuple[int, int] = YEAR_RANGE):
    lo, hi = years
    return (F.col("decimalLatitude").isNotNull() & F.col("decimalLongitude").isNotNull()
            & F.col("species").isNotNull() & F.col("year").isNotNull()
            & F.col("year").between(lo, hi) & F.col("month").between(1, 12))


def quality_filter(bronze: DataFrame, years: tuple[int, int] = YEAR_RANGE) -> DataFrame:
    """Rows with coordinates, a species and a plausible year and month; repeats kept."""
    return bronze.where(passes_quality(years))


def with_grid(df: DataFrame, size: int = 5, lat: str = "decimalLatitude",
              lon: str = "decimalLongitude") -> DataFrame:
    """Add ``lat_bin``, ``lon_bin`` and ``grid_cell`` for a grid of ``size`` degrees."""
    return (df.withColumn("lat_bin", geo.grid_bin(lat, size))
              .withColumn("lon_bin", geo.grid_bin(lon, size))
              .withColumn("grid_cell", geo.grid_cell_id("lat_bin", "lon_bin")))


def first_stored_per_key(df: DataFrame, key: str = schemas.KEY) -> DataFrame:
    """One row per key: the earliest ``_ingested_at``, ties to the smallest ``_id``.

    ``row_number() = 1`` over the key lets Spark place a partial group limit before the
    shuffle, so each map task forwards at most one row per key (a key with very many versions
    never piles up in one task), and columns that later steps do not use are pruned before
    the shuffle instead of travelling with every row.
    """
    w = Window.partitionBy(key).orderBy(F.col("_ingested_at").asc(), F.col("_id").asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_by_key(bronze: DataFrame) -> DataFrame:
    """Keep the first stored version of each occurrence key (unfiltered bronze)."""
    return first_stored_per_key(bronze)


def latest_per_key(bronze: DataFrame, key: str = schemas.KEY) -> DataFrame:
    """Keep the row with the latest year, then month (NULL lowest); ties to the first stored.

    ``row_number() = 1`` lets Spark insert a partial group limit before the shuffle, so each
    map task forwards one row per key.
    """
    w = Window.partitionBy(key).orderBy(
        F.col("year").desc_nulls_last(), F.col("month").desc_nulls_last(),
        F.col("_ingested_at").asc(), F.col("_id").asc())
    return (bronze.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def add_silver_columns(df: DataFrame, size: int = 5) -> DataFrame:
    """Grid, cleaned country, hemisphere and observer key."""
    return (with_grid(df, size)
            .withColumn("country_clean", text.normalize_country("countryCode"))
            .withColumn("hemisphere", geo.hemisphere("decimalLatitude"))
            .withColumn("observer_key", text.normalize_observer("recordedBy")))


def bronze_to_silver(bronze: DataFrame, years: tuple[int, int] = YEAR_RANGE,
                     size: int = 5) -> DataFrame:
    """Filter, keep the first stored valid version per key, then derive silver columns.

    Filtering first means a key whose first version is invalid survives through a later
    valid one.  Derived columns are added after the deduplication so the shuffle carries
    only bronze columns.
    """
    kept = first_stored_per_key(quality_filter(bronze, years))
    return add_silver_columns(kept, size).select(*schemas.SILVER_COLUMNS)


# Staging column names and the silver column each one comes from, in staging order.
STAGING_SOURCES = [
    ("occurrence_id", "occurrenceKey"), ("species", "species"), ("genus", "genus"),
    ("family", "family"), ("taxon_order", "order"), ("taxon_class", "class"),
    ("kingdom", "kingdom"), ("latitude", "decimalLatitude"), ("longitude", "decimalLongitude"),
    ("country", "country_clean"), ("state_province", "stateProvince"),
    ("grid_cell", "grid_cell"), ("lat_bin", "lat_bin"), ("lon_bin", "lon_bin"),
    ("hemisphere", "hemisphere"), ("year", "year"), ("month", "month"), ("day", "day"),
    ("event_date", "eventDate"), ("recorded_by", "observer_key"),
    ("institution_code", "institutionCode"), ("basis_of_record", "basisOfRecord"),
    ("occurrence_status", "occurrenceStatus"),
]


def build_staging(silver: DataFrame) -> DataFrame:
    """Warehouse names for the columns that silver has; cleaned country and observer replace the raw ones."""
    return silver.select(*[F.col(f"`{src}`").alias(dst) for dst, src in STAGING_SOURCES if src in silver.columns])


def staging_view_sql(silver_table: str) -> str:
    """The staging projection as SQL text, for publishing it as a catalog view."""
    cols = ", ".join(f"`{src}` AS `{dst}`" for dst, src in STAGING_SOURCES)
    return f"SELECT {cols} FROM {silver_table}"


def rejection_counts(bronze: DataFrame, silver_rows: DataFrame | None = None,
                     years: tuple[int, int] = YEAR_RANGE) -> DataFrame:
    """Bronze rows failing each silver rule, and valid rows dropped as repeated keys.

    One pass counts every rule; ``duplicate_key`` is valid rows minus silver rows, since
    silver keeps exactly one valid row per key with a valid row.
    """
    preds = quality_predicates(years)
    aggs = [F.count_if(p).alias(name) for name, p in preds.items()]
    aggs.append(F.count_if(passes_quality(years)).alias("_valid"))
    aggs.append(F.count_distinct(F.when(passes_quality(years), F.col(schemas.KEY))).alias("_keys"))
    counts = bronze.agg(*aggs)
    names = list(preds) + ["duplicate_key"]
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"),
                 (F.col("_valid") - F.col("_keys") if n == "duplicate_key" else F.col(n))
                 .cast("bigint").alias("failing_rows"))
        for n in names])).alias("r"))
    return stacked.select("r.rule", "r.failing_rows")


def continent_summary(silver: DataFrame, boxes: list[tuple]) -> DataFrame:
    """Per continent: observations, distinct species and grid cells, largest first."""
    tagged = silver.select(geo.continent_of("lat_bin", "lon_bin", boxes).alias("continent"),
                           "species", "grid_cell")
    return (tagged.groupBy("continent")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct("species").alias("unique_species"),
                 F.count_distinct("grid_cell").alias("grid_cells"))
            .orderBy(F.col("observations").desc(), "continent"))


def layer_counts(raw: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Row counts of the raw, bronze and silver stages."""

    def one(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(stage).alias("stage"), "rows")

    return one("raw", raw).unionByName(one("bronze", bronze)).unionByName(one("silver", silver))


def preview_rows(df: DataFrame, n: int = 5, order_by: str = schemas.KEY) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-n report; Spark keeps a bounded heap)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def volume_gate(raw: DataFrame, minimum: int = 90_000) -> DataFrame:
    """One row: raw count, the minimum, and whether the count reaches it."""
    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("raw_count")).select(
        "raw_count", F.lit(minimum).cast("bigint").alias("minimum"),
        (F.col("raw_count") >= F.lit(minimum)).alias("passed"))
