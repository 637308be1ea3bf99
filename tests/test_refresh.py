"""Quality suite, publishing, the weekly refresh, approximate reports, incremental silver."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from gridbias.operators import clean, quality, resolution
from gridbias.plans import from_files, incremental, refresh
from gridbias.plans.layers import Layers
from gridbias.sources import tables
from tests.compare import rows_of
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def layer_frames(spark, small):
    lay = Layers(spark, small, persist_silver=True)
    return {"silver_occurrences": lay.silver, "stg_occurrences": lay.staging,
            "dim_species": lay.dim_species, "dim_geography": lay.dim_geography,
            "dim_date": lay.dim_date, "fact_observations": lay.fact, "bias_metrics": lay.bias_metrics}


def test_suite_passes_on_clean_layers(layer_frames):
    report = quality.quality_report(layer_frames).collect()
    assert len(report) == 37
    assert all(r.passed for r in report), [r for r in report if not r.passed]
    kinds = {}
    for r in report:
        kinds[r.check_name] = kinds.get(r.check_name, 0) + 1
    assert kinds == {"unique": 9, "not_null": 23, "relationships": 3, "accepted_values": 2}


def test_each_kind_catches_corruption(spark, layer_frames):
    frames = dict(layer_frames)
    dims = frames["dim_geography"]
    frames["dim_geography"] = dims.unionByName(dims.limit(1)).unionByName(
        dims.limit(1).withColumn("continent", F.lit("Atlantis")).withColumn("geo_key", F.lit(None)))
    frames["fact_observations"] = frames["fact_observations"].unionByName(
        frames["fact_observations"].limit(1).withColumn("species_key", F.lit("orphan"))
        .withColumn("occurrence_id", F.lit("new-id")))
    failed = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in quality.quality_report(frames).collect() if not r.passed}
    assert failed[("dim_geography", "geo_key", "unique")] == 1
    assert failed[("dim_geography", "grid_cell", "unique")] == 1
    assert failed[("dim_geography", "geo_key", "not_null")] == 1
    assert failed[("dim_geography", "continent", "accepted_values")] == 1
    assert failed[("fact_observations", "species_key", "relationships")] == 1


def test_check_queries_on_bronze(spark, small):
    dup = {r.value: r.occurrences for r in from_files.check_unique(spark, small).collect()}
    bronze = Layers(spark, small).bronze
    want = {r.occurrenceKey: r["count"] for r in bronze.groupBy("occurrenceKey").count()
            .where("count > 1").collect()}
    assert dup == want
    nulls = {r.column_name: r.null_rows for r in from_files.check_not_null(spark, small).collect()}
    assert nulls["occurrenceKey"] == 0 and set(nulls) == {
        "occurrenceKey", "species", "decimalLatitude", "decimalLongitude", "year", "month"}
    assert from_files.check_relationship(spark, small).count() == 0
    assert from_files.check_accepted_values(spark, small).count() == 0


def test_publish_twice_and_gate(spark, small, tmp_path):
    cat = refresh.Catalog(spark, str(tmp_path / "wh"), prefix=f"t{uuid.uuid4().hex[:6]}_")
    docs, boxes = tables.read_docs(spark, small), tables.read_boxes(spark, small)
    first = [tuple(r) for r in refresh.publish_layers(cat, docs, boxes).collect()]
    second = [tuple(r) for r in refresh.publish_layers(cat, docs, boxes).collect()]
    assert first == second and len(first) == 9
    kinds = {t.name: t.tableType for t in spark.catalog.listTables(cat.db("staging"))}
    assert kinds == {"stg_occurrences": "VIEW"}
    assert dict((r[1], r[3]) for r in first)["bronze_occurrences"] == docs.count()

    n = docs.count()
    aborted = refresh.Catalog(spark, str(tmp_path / "wh2"), prefix=f"a{uuid.uuid4().hex[:6]}_")
    rows = [tuple(r) for r in refresh.weekly_refresh(aborted, docs, boxes, minimum=n + 1).collect()]
    assert rows == [("raw", n)]
    assert not spark.catalog.databaseExists(aborted.db("bronze"))
    rows = [tuple(r) for r in refresh.weekly_refresh(aborted, docs, boxes, minimum=n).collect()]
    assert [r[0] for r in rows] == ["raw"] + [o for _, o, _ in refresh.OBJECTS] + ["quality"]
    assert rows[-1] == ("quality", 0)
    gate = clean.volume_gate(docs, n).first()
    assert gate.passed and not clean.volume_gate(docs, n + 1).first().passed


def test_approx_cell_coverage_bounds(spark, small):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_root(), folder)
        approx = {r.geo_key: r for r in from_files.approx_cell_coverage(spark, base).collect()}
        exact = {r.geo_key: r for r in from_files.cell_coverage(spark, base).collect()}
        assert approx.keys() == exact.keys()
        for k, e in exact.items():
            a = approx[k]
            assert (a.total_observations, a.first_year, a.last_year) == (e.total_observations, e.first_year, e.last_year)
            for col in ("unique_species", "unique_observers"):
                want, got = e[col], a[col]
                assert got == want if want <= 10 else abs(got - want) <= 0.05 * want


def test_approx_quartiles_bounds(spark, small):
    silver = Layers(spark, small).silver
    from gridbias.functions.geo import grid_bin
    counts = sorted(r.n for r in silver.groupBy(grid_bin("decimalLatitude", 1), grid_bin("decimalLongitude", 1))
                    .agg(F.count(F.lit(1)).alias("n")).collect())
    r = resolution.approx_cell_quartiles(silver).first()
    n = len(counts)
    assert r.cells == n
    for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        positions = [i for i, c in enumerate(counts) if c == v]
        assert positions and min(abs(i - q * (n - 1)) for i in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("mark", [dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
                                  dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc),
                                  dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc),
                                  dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)])
def test_incremental_equals_full_rebuild(spark, tmp_path, mark):
    base = os.path.join(data_root(), "odd")
    bronze = Layers(spark, base).bronze
    store = incremental.SilverStore(spark, str(tmp_path / "inc"))
    store.build(bronze, mark)
    merged = store.refresh(bronze)
    full = clean.bronze_to_silver(bronze)
    cols = full.columns
    assert rows_of([r.asDict() for r in merged.collect()], cols) == rows_of([r.asDict() for r in full.collect()], cols)
    assert store.current()[0] in (0, 1)


def test_refresh_fails_the_run_on_a_failing_check(spark, small, tmp_path):
    """A made-up document whose latitude is far beyond any grid passes the silver filter
    (coordinates are not range-checked) but gets no grid cell, so a not-null check fails."""
    docs = tables.read_docs(spark, small)
    bad = docs.limit(1).withColumn("occurrenceKey", F.lit("far-away")).withColumn(
        "decimalLatitude", F.lit("1e12")).withColumn("species", F.lit("Sp far")).withColumn(
        "year", F.lit("2020")).withColumn("month", F.lit("5")).withColumn("_id", F.lit("f" * 24))
    cat = refresh.Catalog(spark, str(tmp_path / "wh"), prefix=f"q{uuid.uuid4().hex[:6]}_")
    with pytest.raises(quality.QualityCheckFailed):
        refresh.weekly_refresh(cat, docs.unionByName(bad), tables.read_boxes(spark, small), minimum=1)
    failed = {(r.table_name, r.column_name) for r in quality.quality_report({
        "silver_occurrences": cat.table("silver", "silver_occurrences"),
        "stg_occurrences": cat.table("staging", "stg_occurrences"),
        "dim_species": cat.table("marts", "dim_species"),
        "dim_geography": cat.table("marts", "dim_geography"),
        "dim_date": cat.table("marts", "dim_date"),
        "fact_observations": cat.table("marts", "fact_observations"),
        "bias_metrics": cat.table("metrics", "bias_metrics")}).collect() if not r.passed}
    assert ("silver_occurrences", "grid_cell") in failed
