"""Inputs on the border between readable and unreadable, made up for these tests."""

import pytest
from pyspark.sql import functions as F

from gridbias.functions import geo, parsing
from gridbias.operators import metrics, warehouse


def test_a_line_break_makes_text_no_number(spark):
    row = spark.createDataFrame([("5\n", "5 ")], "a string, b string").select(
        parsing.decimal_or_null("a"), parsing.int_or_null("a"), parsing.decimal_or_null("b"), parsing.int_or_null("b")).first()
    assert tuple(row) == (None, None, 5.0, 5)


def test_every_bin_that_fits_is_kept(spark):
    values = [(1.5e9,), (-2147483640.0,), (2147483646.0,), (2147483650.0,), (1e12,), (-1e300,), (-0.01,), (None,)]
    found = [r[0] for r in spark.createDataFrame(values, "x double").select(geo.grid_bin("x")).collect()]
    assert found == [1500000000, -2147483640, 2147483645, None, None, None, -5, None]


def test_shares_leave_out_who_is_unknown(spark):
    rows = [("c", "anonymous", None)] * 6 + [("c", "ann", "")] * 3 + [("c", "bob", "M")] + [("d", "anonymous", None)]
    fact = spark.createDataFrame(rows, "geo_key string, recorded_by string, institution_code string")
    cells = spark.createDataFrame([("c", "0_0", "Africa"), ("d", "5_0", "Africa")], "geo_key string, grid_cell string, continent string")
    people = {r.geo_key: r for r in metrics.observer_concentration(fact, cells).collect()}
    assert (people["c"].unique_observers, people["c"].top_observer_share, people["c"].anonymous_share) == (2, 0.3, 0.6)
    assert (people["d"].unique_observers, people["d"].top_observer_share, people["d"].anonymous_share) == (0, 0, 1)
    publishers = {r.geo_key: r for r in metrics.institution_concentration(fact, cells).collect()}
    assert (publishers["c"].institutions, publishers["c"].top_institution_share) == (2, 0.3)


def test_the_fact_keeps_every_staged_row(spark):
    names = [c for c in warehouse.FACT_COLUMNS if not c.endswith("_key") and c != "observation_count"] + ["species", "grid_cell"]
    staged = spark.range(2).select(*(F.lit(None).cast("int" if c in ("year", "month") else "string").alias(c) for c in names))
    rows = warehouse.fact_observations(staged).collect()
    assert len(rows) == 2 and rows[0].geo_key is None
