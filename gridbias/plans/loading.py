"""Load jobs: append search results to a raw document collection.

The collection is a Parquet dataset that only ever grows: documents already stored are never
rewritten, so replaying a load inserts nothing.  A load may also know archives, documents stored
elsewhere that count as stored but are only read.  The documents to insert and the run summary are
computed and written to shared storage before the append, so the append cannot change what the
summary reports.  Summaries grow like the collection: each load adds its rows under its own time,
and a repeated load leaves the earlier ones as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbias import schemas
from gridbias.operators import harvest
from gridbias.session import materialize
from gridbias.sources import pages as page_source
from gridbias.sources import search_service


def open_collection(spark: SparkSession, path: str) -> str:
    """Make an empty collection unless there is one."""
    spark.createDataFrame([], schemas.DOCS_SCHEMA).write.mode("ignore").parquet(path)
    return path


def read_collection(spark: SparkSession, path: str, archives: DataFrame | None = None) -> DataFrame:
    docs = spark.read.schema(schemas.DOCS_SCHEMA).parquet(path)
    return docs if archives is None else docs.unionByName(archives.select(*docs.columns))


def _append(docs: DataFrame, collection_path: str) -> None:
    docs.select(*harvest.DOC_COLUMNS).write.mode("append").parquet(collection_path)


def load_runs(spark: SparkSession, pages: DataFrame, runs: DataFrame, collection_path: str,
              summary_path: str, archives: DataFrame | None = None) -> DataFrame:
    """Replay every captured run in start order into the collection; returns this load's summary."""
    target = read_collection(spark, collection_path, archives)
    log = page_source.parse_log(pages)
    scan = materialize(page_source.paged_scan(log, runs), "pages")
    scoped = materialize(harvest.scope_filter(page_source.unpack_pages(log, runs, scan), runs), "scoped")
    inserted = materialize(harvest.ingest_harvests(scoped, target), "inserted")
    summary = materialize(harvest.load_summary(scan, scoped, inserted, runs), "summary")
    _append(inserted, collection_path)
    summary.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(summary_path)
    return summary


def restart_run(spark: SparkSession, pages: DataFrame, runs: DataFrame, collection_path: str,
                harvest_id: int, archives: DataFrame | None = None) -> DataFrame:
    """Load one restart run against the collection as it stands; returns inserted documents.

    Only the run's own pages from its ``resume_from`` on are read: both bounds are literal
    filters on the page log, so they reach the Parquet scan.
    """
    run = runs.where(F.col("harvest_id") == harvest_id).first()
    if run is None:
        raise ValueError(f"no run {harvest_id}")
    own = pages.where((F.col("harvest_id") == harvest_id) & (F.col("page_offset") >= run.resume_from))
    one = runs.where(F.col("harvest_id") == harvest_id)
    scoped = harvest.scope_filter(page_source.unpack_pages(page_source.parse_log(own), one), one)
    target = read_collection(spark, collection_path, archives)
    inserted = materialize(harvest.append_new(scoped, target), "restart")
    _append(inserted, collection_path)
    return inserted.select(*harvest.DOC_COLUMNS)


def harvest_service(spark: SparkSession, runs: DataFrame, url: str, collection_path: str, summary_path: str,
                    archives: DataFrame | None = None, **options) -> DataFrame:
    """Fetch runs from the search service and load them; returns one summary row for each run.

    A run starts at its ``resume_from``, so a stopped load goes on from any offset.  ``requests``
    counts what was sent, with repeated attempts.  See ``search_service`` for the options.
    """
    pages = search_service.fetch_runs(spark, runs, url, **options)
    summary = load_runs(spark, pages, runs, collection_path, summary_path, archives)
    sent = pages.groupBy("harvest_id").agg(F.count(F.lit(1)).alias("requests"))
    return summary.join(sent, "harvest_id", "left").select(
        "harvest_id", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"), "pages_lost", "inserted", "skipped", "failed")
