"""Load jobs append to a collection, never twice, and restarts read only their own pages."""

import os

from pyspark.sql import functions as F

from gridbias.plans import from_files, loading
from gridbias.sources import tables
from tests.conftest import data_root


def _collection(spark, base, path):
    tables.read_docs(spark, base).write.mode("overwrite").parquet(path)


def test_load_appends_once(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    coll, summ = str(tmp_path / "collection"), str(tmp_path / "summary")
    _collection(spark, base, coll)
    before = loading.read_collection(spark, coll).count()
    pages, runs = tables.read_pages(spark, base), tables.read_runs(spark, base)
    summary = {r.harvest_id: r.inserted for r in loading.load_runs(spark, pages, runs, coll, summ).collect()}
    expected = from_files.ingest_harvests(spark, base).count()
    after = loading.read_collection(spark, coll).count()
    assert after - before == expected == sum(summary.values())
    again = loading.load_runs(spark, pages, runs, coll, str(tmp_path / "summary2")).collect()
    assert sum(r.inserted for r in again) == 0
    assert loading.read_collection(spark, coll).count() == after
    keys = loading.read_collection(spark, coll).groupBy("occurrenceKey").count()
    stored_twice_before = tables.read_docs(spark, base).groupBy("occurrenceKey").count().where("count > 1").count()
    assert keys.where("count > 1").count() == stored_twice_before


def test_restart_inserts_what_the_full_load_attributes_to_it(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    runs = tables.read_runs(spark, base)
    pages = tables.read_pages(spark, base)
    restart = runs.where("resume_from > 0").orderBy("harvest_id").first()
    coll = str(tmp_path / "collection")
    _collection(spark, base, coll)
    earlier = runs.where(F.col("started_at") < restart.started_at)
    loading.load_runs(spark, pages.join(earlier.select("harvest_id"), "harvest_id", "left_semi"),
                      earlier, coll, str(tmp_path / "s"))
    got = {r.occurrenceKey for r in loading.restart_run(spark, pages, runs, coll, restart.harvest_id).collect()}
    want = {r.occurrenceKey for r in from_files.resume_harvest(spark, base).collect()}
    assert got == want
    assert not loading.restart_run(spark, pages, runs, coll, restart.harvest_id).count()
