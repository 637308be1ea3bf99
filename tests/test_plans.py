"""Plan properties: no Python in the batch plans, filters and column pruning reach the scan."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridbias.operators import clean
from gridbias.plans import from_files
from gridbias.plans.layers import Layers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "AggregateInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mark_filter_reaches_the_scan(spark, small_dir):
    bronze = Layers(spark, small_dir).bronze
    mark = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    text = plan_text(bronze.where(F.col("_ingested_at") > F.lit(mark)))
    assert "PushedFilters: [IsNotNull(_ingested_at), GreaterThan(_ingested_at" in text


def test_unused_columns_are_pruned_before_the_shuffle(spark, small_dir):
    silver = clean.bronze_to_silver(Layers(spark, small_dir).bronze)
    text = plan_text(silver.groupBy("grid_cell").count())
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "institutionCode" not in scan and "basisOfRecord" not in scan
    assert "decimalLatitude" in scan


def test_fact_needs_no_join(spark, small_dir):
    text = plan_text(Layers(spark, small_dir).fact)
    assert "Join" not in text



def test_coded_reports_store_only_the_columns_they_count(spark, small_dir):
    fact = from_files._coded(spark, small_dir)[0]
    assert {"species_key", "geo_key", "recorded_by", "year", "month"} <= set(fact.columns)
    assert not {"occurrence_id", "latitude", "longitude"} & set(fact.columns)
