"""Hand-computed cases: statistics, rounding, grid edges, coercion, labels, fan-out."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridbias import schemas
from gridbias.functions import calendar, geo, text
from gridbias.functions.geo import load_boxes
from gridbias.functions.parsing import decimal_or_null, int_or_null
from gridbias.operators import clean, metrics, warehouse
from gridbias.sources import tables
from tests.conftest import data_root

CELL_SCHEMA = ("geo_key string, grid_cell string, lat_bin int, lon_bin int, country string, "
               "continent string, hemisphere string, grid_label string, total_observations bigint, "
               "unique_species bigint, unique_observers bigint, first_year int, last_year int")


def cells(spark, counts, observers=None):
    rows = []
    for i, n in enumerate(counts):
        obs = observers[i] if observers else 1
        rows.append((f"k{i}", f"c{i}", 0, 5 * i, "XX", "Europe" if i % 2 else "Asia", "Northern",
                     "x", n, 1, obs, 2000, 2001))
    return spark.createDataFrame(rows, CELL_SCHEMA)


def test_six_cells(spark):
    c = cells(spark, [1, 1, 2, 3, 5, 12])
    s = metrics.global_stats(c).first()
    assert (s.cells, s.p25, s.p50, s.p75, s.global_avg, s.global_total) == (6, 1.25, 2.5, 4.5, 4.0, 24)
    assert round(s.global_std, 6) == 4.195235
    bm = {r.geo_key: r for r in metrics.bias_metrics(c).collect()}
    expect = {  # count: pct, under, over, category
        "k0": (4.1667, 1, 5, "Severely undersampled"), "k1": (4.1667, 1, 5, "Severely undersampled"),
        "k2": (8.3333, 3, 4, "Moderately undersampled"), "k3": (12.5, 4, 3, "Near average"),
        "k4": (20.8333, 5, 2, "Oversampled"), "k5": (50.0, 6, 1, "Oversampled")}
    for k, (pct, under, over, cat) in expect.items():
        r = bm[k]
        assert (r.pct_of_global, r.undersampled_rank, r.oversampled_rank, r.bias_category) == (pct, under, over, cat)
    z = {r.geo_key: round(r.sampling_zscore, 4) for r in metrics.sampling_zscore(c).collect()}
    assert z == {"k0": -0.7151, "k1": -0.7151, "k2": -0.4767, "k3": -0.2384, "k4": 0.2384, "k5": 1.9069}
    # continent ranks: Asia holds counts 1, 2, 5; Europe 1, 3, 12
    ranks = {r.geo_key: r.undersampled_rank_in_continent for r in bm.values()}
    assert ranks == {"k0": 1, "k2": 2, "k4": 3, "k1": 1, "k3": 2, "k5": 3}


def test_single_cell_and_empty(spark):
    one = metrics.bias_metrics(cells(spark, [7])).first()
    assert one.global_std is None and one.bias_category == "Severely undersampled"
    assert metrics.sampling_zscore(cells(spark, [7])).first().sampling_zscore is None
    assert metrics.bias_metrics(cells(spark, [])).count() == 0


def test_exact_rounding(spark):
    r = metrics.bias_metrics(cells(spark, [201, 3], observers=[200, 3])).where("geo_key = 'k0'").first()
    assert r.obs_per_observer == 1.01
    df = spark.createDataFrame([(1, 24), (2, 3), (1, 8), (5, 0)], "n bigint, d bigint")
    got = [r.p for r in df.select(metrics.pct_of_global(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got == [4.1667, 66.6667, 12.5, None]


def test_equal_quartiles_leave_a_category_empty(spark):
    c = cells(spark, [1, 1, 1, 1, 9])
    cats = {r.bias_category for r in metrics.bias_metrics(c).collect()}
    assert cats == {"Severely undersampled", "Oversampled"}


@pytest.mark.parametrize("lat,lon,cell,label,hemi", [
    (51.5, -0.01, "50_-5", "50N / 5W", "Northern"),
    (0.0, 0.0, "0_0", "0N / 0E", "Northern"),
    (-0.0, -0.0, "0_0", "0N / 0E", "Northern"),
    (-0.01, -5.0, "-5_-5", "5S / 5W", "Southern"),
    (90.0, 180.0, "90_180", "90N / 180E", "Northern"),
    (-90.0, -180.0, "-90_-180", "90S / 180W", "Southern"),
    (4.999999999999999, 9.999999999999998, "0_5", "0N / 5E", "Northern"),
])
def test_grid(spark, lat, lon, cell, label, hemi):
    df = spark.createDataFrame([(lat, lon)], "decimalLatitude double, decimalLongitude double")
    r = clean.with_grid(df).select(
        "grid_cell", geo.grid_label("lat_bin", "lon_bin").alias("label"),
        geo.hemisphere("decimalLatitude").alias("h")).first()
    assert (r.grid_cell, r.label, r.h) == (cell, label, hemi)


def test_coercion(spark):
    decimals = {"52.5": 52.5, " 52.5 ": 52.5, "-0.01": -0.01, ".5": 0.5, "+1e2": 100.0,
                "1E-2": 0.01, "n/a": None, "NaN": None, "Infinity": None, "-Infinity": None,
                "51,2": None, "": None, "  ": None, "1e999": None, "5.": 5.0, "0x10": None,
                "1d": None, " 52.5": None, "\t1": None, None: None}
    ints = {"05": 5, " 2026 ": 2026, "+5": 5, "-0": 0, "2020.7": None, "12.0": None, "": None,
            "00": 0, "x": None, "99999999999": None, "2147483647": 2147483647, None: None}
    df = spark.createDataFrame([(k,) for k in decimals], "t string")
    got = {r.t: r.v for r in df.select("t", decimal_or_null("t").alias("v")).collect()}
    assert got == decimals
    df = spark.createDataFrame([(k,) for k in ints], "t string")
    got = {r.t: r.v for r in df.select("t", int_or_null("t").alias("v")).collect()}
    assert got == ints


def test_continent_edges(spark):
    boxes = load_boxes(tables.read_boxes(spark, os.path.join(data_root(), "sf0.001")))
    cases = {(15, -70): "North America", (35, -5): "Europe", (40, 50): "Africa", (45, 50): "Asia",
             (-10, 110): "Oceania", (-5, 100): "Other", (-60, -60): "South America",
             (-60, 0): "Other", (-65, 0): "Antarctica"}
    df = spark.createDataFrame(list(cases), "lat_bin int, lon_bin int")
    got = {(r.lat_bin, r.lon_bin): r.c for r in
           df.select("lat_bin", "lon_bin", geo.continent_of("lat_bin", "lon_bin", boxes).alias("c")).collect()}
    assert got == cases
    six = load_boxes(tables.read_boxes(spark, os.path.join(data_root(), "sf0.001")), max_order=6)
    r = df.where("lat_bin = -65").select(geo.continent_of("lat_bin", "lon_bin", six).alias("c")).first()
    assert r.c == "Other"


def test_cleaning(spark):
    df = spark.createDataFrame([(None, None), (" de ", " A. Birder "), ("", "ÄRNE"), ("  ", "x  y")],
                               "c string, o string")
    got = [(r.c, r.o) for r in df.select(text.normalize_country("c").alias("c"),
                                         text.normalize_observer("o").alias("o")).collect()]
    assert got == [("UNKNOWN", "anonymous"), ("DE", "a. birder"), ("", "ärne"), ("", "x  y")]


def test_calendar(spark):
    df = spark.createDataFrame([(1999, 12), (2021, 5), (2000, 9)], "year int, month int")
    got = [tuple(r) for r in df.select(calendar.month_name("month"), calendar.season("month"),
                                       calendar.decade("year")).collect()]
    assert got == [("December", "Winter", 1990), ("May", "Spring", 2020), ("September", "Fall", 2000)]


def _docs(spark, rows):
    full = []
    for r in rows:
        d = {n: None for n in schemas.RECORD_FIELDS}
        d.update(species="Sp a", genus="G", family="F", order="O", class_="Aves", kingdom="A",
                 decimalLatitude="48.1", decimalLongitude="11.5", year="2020", month="5",
                 occurrenceStatus="PRESENT")
        d.update(r)
        d["class"] = d.pop("class_")
        full.append(tuple(d[n] for n in schemas.RECORD_FIELDS) + (d["_ingested_at"], d["_id"]))
    return spark.createDataFrame(full, schemas.DOCS_SCHEMA)


T = dt.datetime(2026, 1, 1)


def test_first_valid_version_wins(spark):
    docs = _docs(spark, [
        dict(occurrenceKey="1", year="1850", _ingested_at=T, _id="a"),          # first, invalid
        dict(occurrenceKey="1", year="2001", _ingested_at=T + dt.timedelta(1), _id="c"),
        dict(occurrenceKey="1", year="2002", _ingested_at=T + dt.timedelta(1), _id="b"),
        dict(occurrenceKey="2", year="2020", month="12", _ingested_at=T, _id="d"),
        dict(occurrenceKey="2", year="2021", month="1", _ingested_at=T + dt.timedelta(2), _id="e"),
    ])
    bronze = clean.raw_to_bronze(docs)
    silver = {r.occurrenceKey: r._id for r in clean.bronze_to_silver(bronze).collect()}
    assert silver == {"1": "b", "2": "d"}
    first = {r.occurrenceKey: r._id for r in clean.dedup_by_key(bronze).collect()}
    assert first == {"1": "a", "2": "d"}
    latest = {r.occurrenceKey: r._id for r in clean.latest_per_key(bronze).collect()}
    assert latest == {"1": "b", "2": "e"}


def test_fan_out_case(spark):
    """Three records of one species in one cell, in three regions (made-up records)."""
    docs = _docs(spark, [
        dict(occurrenceKey="1", countryCode="DE", stateProvince="Bayern", _ingested_at=T, _id="a"),
        dict(occurrenceKey="2", countryCode="DE", stateProvince="Hessen", _ingested_at=T, _id="b"),
        dict(occurrenceKey="3", countryCode="FR", stateProvince="Alsace", _ingested_at=T, _id="c",
             genus="Other"),
    ])
    boxes = load_boxes(tables.read_boxes(spark, os.path.join(data_root(), "sf0.001")))
    stg = clean.build_staging(clean.bronze_to_silver(clean.raw_to_bronze(docs)))
    geo_dim = warehouse.dim_geography(stg, boxes).collect()
    assert [(r.country, r.state_province) for r in geo_dim] == [("DE", "Bayern")]
    sp_dim = warehouse.dim_species(stg).collect()
    assert [(r.species, r.genus) for r in sp_dim] == [("Sp a", "G")]
    fact = warehouse.fact_observations(stg)
    cell_rows = metrics.bias_metrics(metrics.cell_table(fact, warehouse.dim_geography(stg, boxes))).collect()
    assert [(r.total_observations, r.global_total) for r in cell_rows] == [(3, 3)]
    coded = metrics.cells_as_coded(fact, warehouse.dim_species_as_coded(stg),
                                   warehouse.dim_geography_as_coded(stg, boxes))
    got = sorted((r.country, r.total_observations) for r in coded.collect())
    # each record meets 2 province rows (DE) or 1 (FR), and 2 lineage rows of its species
    assert got == [("DE", 12), ("FR", 6)]
