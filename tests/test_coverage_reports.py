"""Weekly history, balanced samples, polygons and gaps against plain-Python versions and their laws."""

import datetime as dt
import os
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridbias.functions import geo
from gridbias.operators import clean, gaps, polygons, resolution, sampling
from gridbias.plans import from_files
from tests.conftest import data_root


def observations(spark, counts: dict):
    rows = [(f"{cell}/{i}", f"Species {i % 3}", cell, 2000 + i % 5, 1) for cell, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "occurrence_id string, species string, grid_cell string, year int, month int")


def test_sample_is_balanced_repeatable_and_weighted(spark):
    counts = {"a": 5000, "b": 300, "c": 41, "d": 40, "e": 1}
    stg = observations(spark, counts)
    drawn = sampling.balanced_observations(stg).collect()
    quota = int(statistics.median(counts.values()))
    assert Counter(r.grid_cell for r in drawn) == {c: min(n, quota) for c, n in counts.items()}
    assert len({r.occurrence_id for r in drawn}) == len(drawn)
    for cell, n in counts.items():
        assert sum(r.weight for r in drawn if r.grid_cell == cell) == pytest.approx(n)
    again = sampling.balanced_observations(stg.orderBy(F.rand(1)).repartition(7)).collect()
    assert {r.occurrence_id for r in again} == {r.occurrence_id for r in drawn}
    other = sampling.balanced_observations(stg, seed=1).collect()
    assert {r.occurrence_id for r in other} != {r.occurrence_id for r in drawn}


def test_every_row_is_as_likely_to_be_drawn(spark):
    stg = observations(spark, {"a": 60, "b": 20, "c": 20})
    times = Counter(r.occurrence_id for seed in range(40) for r in sampling.balanced_observations(stg, seed).where("grid_cell = 'a'").collect())
    assert sum(times.values()) == 40 * 20 and len(times) == 60
    assert max(times.values()) < 28  # 13 on average


def test_no_observations(spark):
    stg = observations(spark, {}).withColumns({"taxon_class": F.lit("x"), "lat_bin": F.lit(0), "lon_bin": F.lit(0)})
    assert sampling.balanced_observations(stg).count() == 0
    assert gaps.taxon_gaps(stg).count() == gaps.cell_trend(stg).count() == gaps.species_completeness(stg).count() == 0
    assert gaps.unsampled_cells(stg, []).count() == 2592


def test_worked_examples(spark):
    years = [(f"{y}-{i}", "a", y) for y, n in ((2001, 1), (2003, 2), (2004, 5)) for i in range(n)] + [("z", "b", 2004)]
    trend = gaps.cell_trend(spark.createDataFrame(years, "occurrence_id string, grid_cell string, year int")).collect()
    assert [(r.year, r.observations, round(r.slope, 9)) for r in sorted(trend) if r.grid_cell == "a"] == [
        (2001, 1, 1.4), (2002, 0, 1.4), (2003, 2, 1.4), (2004, 5, 1.4)]
    assert [(r.year, r.slope) for r in trend if r.grid_cell == "b"] == [(2004, None)]
    seen = spark.createDataFrame([("a", s) for s, n in zip("vwxyz", (1, 1, 1, 2, 5)) for _ in range(n)], "grid_cell string, species string")
    r = gaps.species_completeness(seen).first()
    assert (r.unique_species, r.singletons, r.doubletons, r.estimated_species, round(r.completeness_pct, 3)) == (5, 3, 1, 6.5, 76.923)


def test_positions_beyond_the_grid_keep_their_counts(spark):
    rows = [(1e12, 5.0, s, "o") for s in ("x", "x", "y")] + [(1.0, 5.0, None, "o")]
    silver = spark.createDataFrame(rows, "decimalLatitude double, decimalLongitude double, species string, observer_key string")
    found = {(r.grid_size, r.lat_bin): tuple(r)[3:] for r in resolution.multi_resolution_coverage(silver).collect()}
    assert found[5, None] == (3, 2, 1) and found[5, 0] == (1, 0, 1) and len(found) == 8


def test_a_bare_decimal_point_is_read(spark):
    docs = spark.createDataFrame([("12.", ".5", "3.", "1", "2")], "decimalLatitude string, decimalLongitude string, year string, month string, day string")
    assert tuple(clean.coerce_numeric(docs).first()) == (12.0, 0.5, None, 1, 2)


SHAPES = {
    "comb": [(0, 0), (0, 30), (20, 30), (20, 25), (5, 25), (5, 20), (20, 20), (20, 15), (5, 15), (5, 10), (20, 10), (20, 0)],
    "slanted": [(-12.5, -7), (3, 4), (18, -9.5), (2.5, -2.5)],
    "square": [(-10, -10), (-10, 35), (25, 35), (25, -10)],
}


def inside(lat: float, lon: float, ring: list) -> bool:
    odd = False
    for (a, b), (c, d) in zip(ring, ring[1:] + ring[:1]):
        if (d - b) * (lat - a) == (c - a) * (lon - b) and min(a, c) <= lat <= max(a, c) and min(b, d) <= lon <= max(b, d):
            return True
        if (a > lat) != (c > lat) and lon > (d - b) * (lat - a) / (c - a) + b:
            odd = not odd
    return odd


@pytest.mark.parametrize("size", [5.0, 2.0, 40.0])
def test_positions_find_the_first_polygon_around_them(spark, size):
    draw = random.Random(5)
    points = [(draw.uniform(-30, 30), draw.uniform(-30, 45)) for _ in range(3000)]
    points += [(float(a), float(b)) for a in range(-15, 31, 5) for b in range(-15, 41, 5)] + [(1e300, 0.0), (2.5, -2.5), (20.0, 12.5)]
    corners = "array<struct<lat: double, lon: double>>"
    shapes = spark.createDataFrame([(i, n, [(float(a), float(b)) for a, b in r]) for i, (n, r) in enumerate(SHAPES.items())],
                                   f"place int, name string, corners {corners}")
    found = polygons.locate(spark.createDataFrame(points, "y double, x double"), shapes, "y", "x", "shape", "none", size).collect()
    assert len(found) == len(points)
    for r in found:
        assert r["shape"] == next((n for n, ring in SHAPES.items() if inside(r.y, r.x, ring)), "none"), r


def test_only_cells_on_a_border_keep_edges(spark):
    shapes = spark.createDataFrame([(1, "s", [(0.0, 0.0), (0.0, 50.0), (50.0, 50.0), (50.0, 0.0)])],
                                   "place int, name string, corners array<struct<lat: double, lon: double>>")
    cells = polygons.polygon_index(shapes).selectExpr("row", "column", "candidates[0].edges IS NULL AS whole").collect()
    assert {(r.row, r.column) for r in cells if r.whole} == {(a, b) for a in range(1, 9) for b in range(1, 9)}


def test_any_number_of_boxes(spark):
    """Made-up boxes: each cell lies in many, and the first one that fits wins."""
    boxes = [(i, f"box {i}", -90 + i % 37 * 5, 85, -180 + i % 71 * 5, 175) for i in range(12_000, 0, -1)]
    boxes.sort()
    cells = gaps.world_cells(spark).select("lat_bin", "lon_bin", geo.continent_of("lat_bin", "lon_bin", boxes).alias("few"),
                                           geo.continent_of("lat_bin", "lon_bin", boxes[:90]).alias("first")).collect()
    for r in cells[::7]:
        for found, some in ((r.few, boxes), (r["first"], boxes[:90])):
            assert found == next((b[1] for b in some if b[2] <= r.lat_bin <= b[3] and b[4] <= r.lon_bin <= b[5]), "Other")


def test_star_reports_leave_the_fact_where_it_is(spark):
    """With a size limit between the dimensions and the fact, no plan deals the fact out by cell."""
    base = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60k")
    try:
        for report in (from_files.monthly_by_continent, from_files.monthly_distribution, from_files.sampling_effort_by_decade):
            plan = report(spark, base)._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning(geo_key" not in plan and "BroadcastHashJoin" in plan, report.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
