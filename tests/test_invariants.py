"""Invariants: counts add up to the fact, and results do not depend on partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from gridbias.operators import clean
from gridbias.plans import from_files
from tests.compare import rows_of
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_counts_add_up_to_the_fact(spark, odd):
    n = from_files.fact_observations(spark, odd).count()
    assert _total(from_files.cell_coverage(spark, odd), "total_observations") == n
    assert _total(from_files.monthly_distribution(spark, odd), "observations") == n
    assert _total(from_files.monthly_by_continent(spark, odd), "observations") == n
    assert _total(from_files.bias_bands(spark, odd), "observations") == n
    assert _total(from_files.cell_country_coverage(spark, odd), "total_observations") == n
    assert abs(_total(from_files.continent_density(spark, odd), "share_pct") - 100.0) < 1e-9
    sizes = {r.grid_size: r.n for r in from_files.multi_resolution_coverage(spark, odd)
             .groupBy("grid_size").agg(F.sum("total_observations").alias("n")).collect()}
    assert set(sizes.values()) == {from_files.bronze_to_silver(spark, odd).count()}
    layers = {r.stage: r.rows for r in from_files.layer_counts(spark, odd).collect()}
    rules = {r.rule: r.failing_rows for r in from_files.rejection_counts(spark, odd).collect()}
    any_rule = None
    for pred in clean.quality_predicates().values():
        any_rule = pred if any_rule is None else (any_rule | pred)
    failing = from_files.raw_to_bronze(spark, odd).where(any_rule).count()
    assert layers["bronze"] == layers["silver"] + rules["duplicate_key"] + failing


def test_results_do_not_depend_on_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outputs = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = from_files.bias_metrics(spark, odd)
            outputs.append(rows_of([r.asDict() for r in df.collect()], df.columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outputs[0] == outputs[1]
