"""Every report of the workload as a function of (spark, base_dir).

``base_dir`` holds the input tables as ``<name>.parquet``.  Each function reads what it
needs from there and returns a lazy DataFrame (the cell table, shared by the metrics, is
written once to the shared checkpoint folder).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbias import schemas
from gridbias.functions import geo, text
from gridbias.functions.geo import load_boxes
from gridbias.operators import (clean, gaps, harvest, history, metrics, polygons, quality, resolution, sampling,
                                species, warehouse)
from gridbias.plans import corrections, incremental, loading, refresh, repair
from gridbias.plans.layers import Layers
from gridbias.session import checkpoint_root, materialize, scratch_path
from gridbias.sources import pages as page_source
from gridbias.sources import tables
from gridbias.streaming import docs as docs_stream
from gridbias.streaming import pages as pages_stream


#: Silver columns that coverage per cell, month and taxon is counted from.
COVERAGE_COLUMNS = ["species", "grid_cell", "lat_bin", "lon_bin", "country_clean", "stateProvince", "hemisphere",
                    "observer_key", "year", "month"]


def _shared(spark: SparkSession, base_dir: str, *more: str) -> Layers:
    """Layers for reports that read silver through several branches (dimensions and fact):
    the columns they need, and ``more``, are written once to shared storage."""
    return Layers(spark, base_dir, persist_silver=True, columns=[*COVERAGE_COLUMNS, *more])


# ---- refinement: raw -> bronze -> silver -> staging -------------------------------------

def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates and date parts of every stored document as numbers (NULL when unreadable)."""
    docs = tables.read_docs(spark, base_dir)
    return clean.coerce_numeric(docs.select(
        "occurrenceKey", "_id", *schemas.DOUBLE_FIELDS, *schemas.INT_FIELDS))


def raw_to_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored document with its 19 fields, numbers coerced, nothing dropped."""
    return Layers(spark, base_dir).bronze


def quality_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze rows with coordinates, a species and a plausible year and month."""
    return clean.quality_filter(Layers(spark, base_dir).bronze)


def grid_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid bins and cell id of every bronze row that has both coordinates."""
    bronze = Layers(spark, base_dir).bronze
    located = bronze.where(F.col("decimalLatitude").isNotNull()
                           & F.col("decimalLongitude").isNotNull())
    return clean.with_grid(located).select("occurrenceKey", "_id", "lat_bin", "lon_bin",
                                           "grid_cell")


def normalize_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned country code of every stored document."""
    docs = tables.read_docs(spark, base_dir)
    return docs.select("occurrenceKey", "_id", "countryCode",
                       text.normalize_country("countryCode").alias("country_clean"))


def normalize_observer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observer key of every stored document."""
    docs = tables.read_docs(spark, base_dir)
    return docs.select("occurrenceKey", "_id", "recordedBy",
                       text.normalize_observer("recordedBy").alias("observer_key"))


def hemisphere_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hemisphere of every bronze row that has a latitude."""
    bronze = Layers(spark, base_dir).bronze
    return (bronze.where(F.col("decimalLatitude").isNotNull())
            .select("occurrenceKey", "_id", geo.hemisphere("decimalLatitude").alias("hemisphere")))


def dedup_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first stored version of every occurrence key."""
    return clean.dedup_by_key(Layers(spark, base_dir).bronze)


def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The version with the latest year and month of every occurrence key."""
    return clean.latest_per_key(Layers(spark, base_dir).bronze)


def bronze_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver: the first valid version of each key with grid and cleaned attributes."""
    return Layers(spark, base_dir).silver


def build_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver under warehouse column names."""
    return Layers(spark, base_dir).staging


def rejection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze rows failing each silver rule, and valid rows dropped as repeats."""
    return clean.rejection_counts(Layers(spark, base_dir).bronze)


def layer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the raw, bronze and silver stages."""
    lay = Layers(spark, base_dir)
    return clean.layer_counts(lay.docs, lay.bronze, lay.silver)


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five silver rows by occurrence key."""
    return clean.preview_rows(Layers(spark, base_dir).silver, 5)


def continent_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations, species and cells per continent of silver (six boxes)."""
    lay = Layers(spark, base_dir)
    six = load_boxes(tables.read_boxes(spark, base_dir), max_order=6)
    return clean.continent_summary(lay.silver, six)


def volume_gate(spark: SparkSession, base_dir: str, minimum: int = 90_000) -> DataFrame:
    """Whether the collection holds enough documents for a refresh."""
    return clean.volume_gate(tables.read_docs(spark, base_dir), minimum)


# ---- star schema -------------------------------------------------------------------------

def dim_species(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per species with its most common lineage and hashed key."""
    return Layers(spark, base_dir).dim_species


def dim_species_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per species and lineage, keys repeating across lineages."""
    return warehouse.dim_species_as_coded(Layers(spark, base_dir).staging)


def dim_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per grid cell with its most common country and province."""
    return Layers(spark, base_dir).dim_geography


def dim_geography_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cell, country and province, cell keys repeating."""
    lay = Layers(spark, base_dir)
    return warehouse.dim_geography_as_coded(lay.staging, lay.boxes)


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per observed year and month with calendar names and key."""
    return Layers(spark, base_dir).dim_date


def fact_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per staged occurrence with its three hashed keys."""
    return Layers(spark, base_dir).fact


def star_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact joined to all three dimensions, one wide row per observation."""
    lay = Layers(spark, base_dir, persist_silver=True)
    return warehouse.star_join(lay.fact, lay.dim_species, lay.dim_geography, lay.dim_date)


def classify_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continent of every sampled (lat_bin, lon_bin) pair."""
    lay = Layers(spark, base_dir)
    return (lay.silver.select("lat_bin", "lon_bin").distinct()
            .select("lat_bin", "lon_bin",
                    geo.continent_of("lat_bin", "lon_bin", lay.boxes).alias("continent")))


def grid_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display label of every sampled (lat_bin, lon_bin) pair."""
    lay = Layers(spark, base_dir)
    return (lay.silver.select("lat_bin", "lon_bin").distinct()
            .select("lat_bin", "lon_bin", geo.grid_label("lat_bin", "lon_bin").alias("grid_label")))


def species_lineage_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species whose staged rows disagree on lineage."""
    return warehouse.species_lineage_conflicts(Layers(spark, base_dir).staging)


def multi_country_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells whose staged rows span several countries or provinces."""
    return warehouse.multi_country_cells(_shared(spark, base_dir).staging)


# ---- metrics -----------------------------------------------------------------------------

def cell_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations, species, observers and year span of every sampled cell."""
    return metrics.cell_coverage(_shared(spark, base_dir).cells)


def global_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, mean, sample deviation and total of observations per cell."""
    return metrics.global_stats(_shared(spark, base_dir).cells)


def sampling_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell's rank from least and from most sampled."""
    return metrics.sampling_ranks(_shared(spark, base_dir).cells)


def rank_in_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell's rank from least sampled within its continent."""
    return metrics.rank_in_continent(_shared(spark, base_dir).cells)


def pct_of_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell's share of all observations, in percent."""
    cells = _shared(spark, base_dir).cells
    s = metrics.stats_literals(metrics.global_stats(cells))
    return cells.select("geo_key", "total_observations",
                        metrics.pct_of_global(F.col("total_observations"), s["global_total"])
                        .alias("pct_of_global"))


def obs_per_observer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations per distinct observer in each cell."""
    cells = _shared(spark, base_dir).cells
    return cells.select("geo_key", "total_observations", "unique_observers",
                        metrics.obs_per_observer(F.col("total_observations"),
                                                 F.col("unique_observers"))
                        .alias("obs_per_observer"))


def bias_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell's quartile category."""
    cells = _shared(spark, base_dir).cells
    s = metrics.stats_literals(metrics.global_stats(cells))
    return cells.select("geo_key", "total_observations",
                        metrics.bias_category(F.col("total_observations"), s["p25"], s["p50"],
                                              s["p75"]).alias("bias_category"))


def bias_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-cell sampling-bias table: coverage, share, ranks, category, statistics."""
    return _shared(spark, base_dir).bias_metrics


def sampling_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard score of each cell's observation count."""
    return metrics.sampling_zscore(_shared(spark, base_dir).cells)


def monthly_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations, richness and observers per month, continent, country, hemisphere."""
    return _shared(spark, base_dir).monthly


def monthly_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations, richness and observers per month and continent."""
    lay = _shared(spark, base_dir)
    return metrics.monthly_by_continent(lay.fact, lay.dim_geography)


def ordered_monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly distribution numbered in report order."""
    return metrics.ordered_monthly_report(materialize(_shared(spark, base_dir).monthly, "monthly"))


def bias_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells and observations in four bands on fixed cut-offs."""
    return metrics.bias_bands(_shared(spark, base_dir).cells)


def continent_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations, cells, mean per cell and share per continent."""
    return metrics.continent_density(_shared(spark, base_dir).cells)


def most_undersampled(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The least sampled cells with their standard scores."""
    return metrics.most_undersampled(_shared(spark, base_dir).bias_metrics, k)


def category_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells and observations of each continent in each category."""
    return metrics.category_by_continent(_shared(spark, base_dir).bias_metrics)


def undersampled_in_each_continent(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The least sampled cells of each continent, ties included."""
    return metrics.undersampled_in_each_continent(_shared(spark, base_dir).bias_metrics, k)


def cell_country_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage of each cell split by each record's own country."""
    return metrics.cell_country_coverage(Layers(spark, base_dir).staging)


# ---- loading: captured pages -> raw collection ----------------------------------------------

def _scan(spark: SparkSession, base_dir: str):
    """The page log, parsed once, with its runs and resolved pages."""
    log = page_source.parse_log(tables.read_pages(spark, base_dir))
    runs = tables.read_runs(spark, base_dir)
    return log, runs, page_source.paged_scan(log, runs)


def _scoped(spark: SparkSession, base_dir: str):
    log, runs, scan = _scan(spark, base_dir)
    return runs, harvest.scope_filter(page_source.unpack_pages(log, runs, scan), runs)


def paged_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every counted page of every load run with its outcome."""
    scan = page_source.paged_scan(tables.read_pages(spark, base_dir), tables.read_runs(spark, base_dir))
    return scan.select("harvest_id", "page_offset", "outcome", "attempts", "entries",
                       "fetched_at", "is_empty")


def unpack_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept entry of every usable page, fields as literal text."""
    log, runs, scan = _scan(spark, base_dir)
    return page_source.unpack_pages(log, runs, scan).select(*page_source.ENTRY_COLUMNS)


def scope_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries within their run's requested scope."""
    _, scoped = _scoped(spark, base_dir)
    return scoped.select(*page_source.ENTRY_COLUMNS)


def append_new(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents the earliest load run inserts into the collection."""
    runs, scoped = _scoped(spark, base_dir)
    batch = scoped.join(harvest.first_run(runs), "harvest_id", "left_semi")
    return harvest.append_new(batch, tables.read_docs(spark, base_dir)).select(*harvest.DOC_COLUMNS)


class Load:
    """A load into a fresh collection beside the stored documents of a folder, which are only read."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.archives = spark, tables.read_docs(spark, base_dir)
        self.pages, self.runs = tables.read_pages(spark, base_dir), tables.read_runs(spark, base_dir)
        root = scratch_path(spark, "load")
        self.collection, self.summary = loading.open_collection(spark, f"{root}/documents"), f"{root}/summary"

    def run(self, runs: DataFrame) -> DataFrame:
        return loading.load_runs(self.spark, self.pages, runs, self.collection, self.summary, self.archives)

    def added(self) -> DataFrame:
        return loading.read_collection(self.spark, self.collection)


def ingest_harvests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that a load of all runs, in start order, adds to the collection."""
    load = Load(spark, base_dir)
    load.run(load.runs)
    return load.added()


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted, skipped and failed documents and page outcomes per load run, from a load of all runs."""
    load = Load(spark, base_dir)
    return load.run(load.runs)


def resume_harvest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that the first restarted run adds, after a load of the runs that started before it."""
    load = Load(spark, base_dir)
    restart = harvest.restart_run(load.runs).first()
    if restart is None:
        return load.added()
    earlier = F.col("started_at") < F.lit(restart.started_at)
    same_start = (F.col("started_at") == F.lit(restart.started_at)) & (F.col("harvest_id") < restart.harvest_id)
    load.run(load.runs.where(earlier | same_start))
    return loading.restart_run(spark, load.pages, load.runs, load.collection, restart.harvest_id, load.archives)


def collection_after_harvests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key of the grown collection: stored copies and inserting run."""
    _, scoped = _scoped(spark, base_dir)
    docs = tables.read_docs(spark, base_dir)
    return harvest.collection_after_harvests(docs, harvest.ingest_harvests(scoped, docs))


def page_fetch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page-fetching health of every load run."""
    return harvest.page_fetch_report(page_source.parse_log(tables.read_pages(spark, base_dir)),
                                     tables.read_runs(spark, base_dir))


def harvest_from_service(spark: SparkSession, base_dir: str, url: str, **options) -> DataFrame:
    """Fetches the runs of a folder from the search service and loads what its documents lack."""
    load = Load(spark, base_dir)
    return loading.harvest_service(spark, load.runs, url, load.collection, load.summary, load.archives, **options)


def resume_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each stopped run must restart, and which run resumed it."""
    return harvest.resume_point(tables.read_pages(spark, base_dir),
                                tables.read_runs(spark, base_dir))


# ---- quality checks, publishing and the weekly refresh --------------------------------------

def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrence keys stored more than once in bronze."""
    return quality.check_unique(Layers(spark, base_dir).bronze, "occurrenceKey")


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs in the bronze columns silver requires."""
    return quality.check_not_null(
        Layers(spark, base_dir).bronze,
        ["occurrenceKey", "species", "decimalLatitude", "decimalLongitude", "year", "month"])


def check_relationship(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact keys without a row in their dimension."""
    lay = Layers(spark, base_dir, persist_silver=True)
    fact = lay.fact
    return (quality.check_relationship(fact, "species_key", lay.dim_species, "species_key")
            .unionByName(quality.check_relationship(fact, "geo_key", lay.dim_geography, "geo_key"))
            .unionByName(quality.check_relationship(fact, "date_key", lay.dim_date, "date_key")))


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continent and category labels outside their allowed lists."""
    lay = Layers(spark, base_dir, persist_silver=True)
    return (quality.check_accepted_values(lay.dim_geography, "continent", schemas.CONTINENTS)
            .unionByName(quality.check_accepted_values(lay.bias_metrics, "bias_category",
                                                       schemas.CATEGORIES)))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 37 checks over layers built once: silver and the (small) dimensions are written
    to shared storage, so each check reads a stored table instead of rebuilding it.

    A failed check fails the run: it raises ``QualityCheckFailed``.
    """
    lay = Layers(spark, base_dir, persist_silver=True)
    report = materialize(quality.quality_report({
        "silver_occurrences": lay.silver, "stg_occurrences": lay.staging, "dim_species": lay.dim_species,
        "dim_geography": lay.dim_geography, "dim_date": lay.dim_date, "fact_observations": lay.fact,
        "bias_metrics": lay.bias_metrics}), "quality_report")
    failed = quality.failing(report)
    if failed:
        raise quality.QualityCheckFailed(f"{failed} quality checks failed")
    return report


def _catalog(spark: SparkSession) -> refresh.Catalog:
    return refresh.Catalog(spark, f"{checkpoint_root(spark)}/gridbias-warehouse")


def publish_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes every layer to its namespace; one row per published object."""
    return refresh.publish_layers(_catalog(spark), tables.read_docs(spark, base_dir),
                                  tables.read_boxes(spark, base_dir))


def weekly_refresh(spark: SparkSession, base_dir: str, minimum: int = 90_000,
                   on_low: str = "abort") -> DataFrame:
    """Gate, all layers and the quality suite in one job; one row per stage."""
    return refresh.weekly_refresh(_catalog(spark), tables.read_docs(spark, base_dir),
                                  tables.read_boxes(spark, base_dir), minimum, on_low)


# ---- large-input and multi-resolution coverage; parity with the fan-out model -----------------

def approx_cell_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell coverage with sketched distinct counts, for very large inputs."""
    lay = _shared(spark, base_dir)
    return resolution.approx_cell_coverage(lay.fact, lay.dim_geography)


def approx_cell_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of observations per cell on a 1 degree grid."""
    return resolution.approx_cell_quartiles(Layers(spark, base_dir).silver, size=1)


def multi_resolution_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell coverage at grid sizes 1, 2, 5 and 10 degrees."""
    return resolution.multi_resolution_coverage(Layers(spark, base_dir).silver)


def _coded(spark: SparkSession, base_dir: str):
    lay = _shared(spark, base_dir, "genus", "family", "order", "class", "kingdom")
    return (lay.fact, warehouse.dim_species_as_coded(lay.staging),
            warehouse.dim_geography_as_coded(lay.staging, lay.boxes))


def bias_metrics_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-cell metrics with the count inflation of repeated dimension keys."""
    return metrics.bias_metrics(metrics.cells_as_coded(*_coded(spark, base_dir)))


def monthly_distribution_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly distribution with the inflation of repeated keys."""
    return metrics.monthly_distribution_as_coded(*_coded(spark, base_dir))


# ---- incremental refresh ------------------------------------------------------------------------

DEFAULT_MARK = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def incremental_silver_refresh(spark: SparkSession, base_dir: str,
                               mark: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """Silver built up to ``mark``, then refreshed with everything ingested after it."""
    store = incremental.SilverStore(spark, scratch_path(spark, "incremental"))
    bronze = Layers(spark, base_dir).bronze
    store.build(bronze, mark)
    return store.refresh(bronze)


# ---- streams ---------------------------------------------------------------------------------

def stream_dedup_docs(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The first stored version of each key, kept current by a stream."""
    root = scratch_path(spark, "stream-dedup")
    proc = docs_stream.DedupStream(spark, root)
    docs_stream.run(tables.read_stream(spark, base_dir, "occurrence_docs", files_per_batch),
                    proc, f"{root}/checkpoint")
    return proc.result()


def stream_cell_counts(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-cell silver counts kept current by a stream."""
    root = scratch_path(spark, "stream-cells")
    proc = docs_stream.SilverCountsStream(spark, root)
    docs_stream.run(tables.read_stream(spark, base_dir, "occurrence_docs", files_per_batch),
                    proc, f"{root}/checkpoint")
    return proc.cell_counts()


def stream_bias_metrics(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The per-cell bias table republished after every micro-batch."""
    root = scratch_path(spark, "stream-bias")
    boxes = load_boxes(tables.read_boxes(spark, base_dir))
    proc = docs_stream.SilverCountsStream(spark, root, boxes, publish_path=f"{root}/bias_metrics")
    docs_stream.run(tables.read_stream(spark, base_dir, "occurrence_docs", files_per_batch),
                    proc, f"{root}/checkpoint")
    return proc.published()


def stream_ingest_pages(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The load summary of page fetches loaded as a stream."""
    root = scratch_path(spark, "stream-pages")
    proc = pages_stream.PageLoadStream(spark, root, tables.read_runs(spark, base_dir),
                                       tables.read_docs(spark, base_dir))
    docs_stream.run(tables.read_stream(spark, base_dir, "occurrence_pages", files_per_batch),
                    proc, f"{root}/checkpoint")
    return proc.summary()


# ---- further coverage reports -------------------------------------------------------------------

def sampling_effort_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations, cells, species and observers per decade and continent."""
    lay = _shared(spark, base_dir)
    return metrics.sampling_effort_by_decade(lay.fact, lay.dim_geography)


def basis_of_record_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations by basis of record within each continent."""
    lay = _shared(spark, base_dir, "basisOfRecord")
    return metrics.basis_of_record_mix(lay.fact, lay.dim_geography)


def observer_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each cell's observations made by its most active observer."""
    lay = _shared(spark, base_dir)
    return metrics.observer_concentration(lay.fact, lay.dim_geography)


def institution_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each cell's observations published by its largest institution."""
    lay = _shared(spark, base_dir, "institutionCode")
    return metrics.institution_concentration(lay.fact, lay.dim_geography)


def seasonal_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar months with and without observations in each cell."""
    lay = _shared(spark, base_dir)
    return metrics.seasonal_coverage_gaps(lay.fact, lay.dim_geography)


# ---- change over time, gaps and samples -----------------------------------------------------------

def weekly_bias_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bias report of every past week: each cell's score, rank and category, and what changed."""
    lay = Layers(spark, base_dir)
    return history.weekly_bias_history(lay.silver, lay.docs)


def polygon_continents(spark: SparkSession, base_dir: str, shapes: DataFrame) -> DataFrame:
    """Continent of every observation by polygons, beside the one that its cell's bounding box gives.

    ``shapes`` has ``place`` (order of testing), ``name`` and ``corners``, an array of
    ``struct<lat, lon>``.
    """
    lay = Layers(spark, base_dir)
    stg = lay.staging.select("occurrence_id", "latitude", "longitude", "grid_cell",
                             geo.continent_of("lat_bin", "lon_bin", lay.boxes).alias("box"))
    return polygons.locate(stg, shapes, "latitude", "longitude", "continent").select(
        "occurrence_id", "continent", F.when(F.col("grid_cell").isNotNull(), F.col("box")).alias("box_continent"))


def balanced_observations(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """A random sample with at most the median number of observations from each cell."""
    lay = Layers(spark, base_dir, persist_silver=True, columns=["occurrenceKey", "species", "grid_cell", "year", "month"])
    return sampling.balanced_observations(lay.staging, seed)


def unsampled_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """World cells that nobody has sampled, with the sampling around them."""
    lay = Layers(spark, base_dir)
    return gaps.unsampled_cells(lay.staging, lay.boxes)


def taxon_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed and expected records of each class in each sampled cell."""
    return gaps.taxon_gaps(Layers(spark, base_dir).staging)


def cell_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations of each cell by year, and their linear trend."""
    return gaps.cell_trend(Layers(spark, base_dir).staging)


def species_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species seen in each cell and an estimate of those that remain unseen."""
    return gaps.species_completeness(Layers(spark, base_dir).staging)


def species_range_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of each species and the share of them that are severely undersampled."""
    lay = _shared(spark, base_dir)
    s = metrics.stats_literals(metrics.global_stats(lay.cells))
    category = metrics.bias_category(F.col("total_observations"), s["p25"], s["p50"], s["p75"])
    return gaps.species_range_coverage(lay.staging, lay.cells.select("grid_cell", category.alias("bias_category")))


# ---- species, repairs and corrections ---------------------------------------------------------------

def species_reporting_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the visits to each species' range that recorded it, by year."""
    return species.reporting_rates(Layers(spark, base_dir).staging)


def likely_missing_species(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species recorded next to a cell but never in it, as a search list for observers."""
    return species.likely_missing(Layers(spark, base_dir).staging)


def species_range_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extent of each species' range and the area that it occupies."""
    return species.range_size(Layers(spark, base_dir).staging)


def repair_rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that silver rejects, repaired or quarantined with their reasons; both are stored."""
    found = repair.store_repairs(_catalog(spark), tables.read_docs(spark, base_dir))
    return found.select("_id", schemas.KEY, "outcome", "reasons", *schemas.DOUBLE_FIELDS, "year", "month")


def incremental_harvest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the captured pages that are new or were corrected since they were stored, taken into the collection."""
    collection = corrections.CorrectedCollection(spark, scratch_path(spark, "collection"), tables.read_docs(spark, base_dir))
    written = collection.load(tables.read_pages(spark, base_dir), tables.read_runs(spark, base_dir))
    return written.select(schemas.KEY, "action", "last_interpreted", "changed_fields")
