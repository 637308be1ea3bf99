"""Corrections from the service, repairs of rejected records and repeated sightings against plain-Python versions."""

import datetime as dt
import math
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from gridbias.operators import clean, corrections, repair, sightings
from gridbias.plans.corrections import CorrectedCollection
from gridbias.plans.refresh import Catalog
from gridbias.plans.repair import silver_with_repairs, store_repairs
from gridbias.sources import tables
from tests.conftest import data_root


def read_time(text):
    if not text or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text, re.ASCII):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def utc(rows, name):
    return rows.withColumn(name, F.unix_micros(name))


def micros(time):
    return None if time is None else (time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def test_times_need_an_offset(spark):
    texts = ["2026-02-19T14:54:19.000+00:00", "2026-02-19T14:54:19Z", "2026-02-19T14:54:19", "2026-02-30T14:54:19Z", "yesterday", None, "2026-02-19T16:54:19+02:00"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, lastInterpreted string")
    got = [r[0] for r in rows.orderBy("i").select(F.unix_seconds(corrections.interpreted_at())).collect()]
    assert got == [1771512859, 1771512859, None, None, None, None, 1771512859]


def number(text, comma=False):
    text = (text or "").strip(" ")
    text = text.replace(",", ".") if comma else text
    ok = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return float(text) if ok and math.isfinite(float(text)) else None


def whole(text):
    text = (text or "").strip(" ")
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text)) < 2**31 else None


def broken_rules(lat, lon, name, year, month):
    found = {"latitude_null": lat is None, "longitude_null": lon is None, "species_null": name is None, "year_null": year is None,
             "year_out_of_range": year is not None and not 1900 <= year <= 2026, "month_invalid": month is None or not 1 <= month <= 12}
    return [n for n, bad in found.items() if bad]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairs(spark, folder):
    base = os.path.join(data_root(), folder)
    docs = tables.read_docs(spark, base)
    want = {}
    for r in docs.collect():
        lat, lon, year, month = number(r.decimalLatitude), number(r.decimalLongitude), whole(r.year), whole(r.month)
        reasons = broken_rules(lat, lon, r.species, year, month)
        if reasons:
            lat = number(r.decimalLatitude, comma=True) if lat is None else lat
            lon = number(r.decimalLongitude, comma=True) if lon is None else lon
            if {"year_null", "year_out_of_range", "month_invalid"} & set(reasons) and re.match("[0-9]{4}-[0-9]{2}", r.eventDate or ""):
                year, month = int(r.eventDate[:4]), int(r.eventDate[5:7])
            outcome = "quarantined" if broken_rules(lat, lon, r.species, year, month) else "repaired"
            want[r._id] = (r.occurrenceKey, outcome, reasons, lat, lon, year, month)
    rows = repair.repair_rejected(docs).collect()
    got = {r._id: (r.occurrenceKey, r.outcome, r.reasons, r.decimalLatitude, r.decimalLongitude, r.year, r.month) for r in rows}
    assert got == want and len(rows) == len(want) and {w[1] for w in want.values()} == {"repaired", "quarantined"}


def test_silver_takes_up_repairs(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    docs = tables.read_docs(spark, base)
    cat = Catalog(spark, str(tmp_path), prefix="mended_")
    found = store_repairs(cat, docs)
    quarantined = cat.table("bronze", "quarantined_occurrences")
    assert quarantined.where("size(reasons) = 0").count() == 0
    assert quarantined.count() + cat.table("bronze", "repaired_occurrences").count() == found.count()
    bronze = clean.raw_to_bronze(docs)
    before, after = clean.bronze_to_silver(bronze), silver_with_repairs(cat, bronze)
    keys = {r[0] for r in before.select("occurrenceKey").collect()} | {r[0] for r in found.where("outcome = 'repaired'").select("occurrenceKey").collect()}
    assert {r[0] for r in after.select("occurrenceKey").collect()} == keys and after.count() == len(keys) > before.count()


def groups(rows: list[tuple]) -> dict:
    """Group by comparing all documents with each other."""
    keyed = []
    for i, key, name, date, who, lat, lon in rows:
        names = {n.strip(" ").lower() for n in (who or "").split(";")} - {""}
        if name and date and re.fullmatch(r"\d{4}-\d\d-\d\d", date[:10]) and names and None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180:
            a, b = math.radians(lat), math.radians(lon)
            keyed.append((i, key, name.strip(" ").lower(), date[:10], names, (math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a))))
    root = {k[0]: k[0] for k in keyed}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, one in enumerate(keyed):
        for other in keyed[:n]:
            if one[2:4] == other[2:4] and one[4] & other[4] and 2 * 6371 * math.asin(min(1.0, math.dist(one[5], other[5]) / 2)) <= 1:
                low, high = sorted((top(one[0]), top(other[0])))
                root[high] = low
    members = defaultdict(list)
    for k in keyed:
        members[top(k[0])].append(k)
    return {k[0]: (g, len(m), len({x[1] for x in m} - {None})) for g, m in members.items() if len(m) > 1 for k in m}


def test_repeated_sightings(spark):
    """Made-up documents, close together around the equator, a pole and the date line, some of them in chains."""
    draw = random.Random(11)
    rows = []
    for n in range(900):
        lat0, lon0 = draw.choice([(0.0, 0.0), (89.99, 10.0), (51.5, 179.999), (51.5, -179.999), (-33.0, 151.0)])
        lat, lon = min(90.0, lat0 + draw.gauss(0, 0.02)), lon0 + draw.gauss(0, 0.03)
        who = draw.choice(["Ann", "ann ; Bo", "Bo;", " BO", "Cy;;Ann", ";", None, "Cy"])
        rows.append((f"{n:04}", f"k{n % 700}", draw.choice(["Norzel aeus", " norzel AEUS ", "Vepho"]), draw.choice(["2022-11-20", "2022-11-20T10:00", "2022-11-21", "2022"]), who, lat, lon))
    rows += [(f"c{n:03}", None, "Chain", "2020-01-01", "Di", 10.0, 20 + n * 0.009) for n in range(60)]
    rows += [("n1", "x", None, "2020-01-01", "Di", 1.0, 1.0), ("n2", "x", "Chain", None, "Di", 1.0, 1.0), ("n3", "x", "Chain", "2020-01-01", "Di", None, 1.0)]
    docs = spark.createDataFrame(rows + rows[:50], "_id string, occurrenceKey string, species string, eventDate string, recordedBy string, decimalLatitude double, decimalLongitude double")
    found = sightings.duplicate_sightings(docs).collect()
    want = groups(rows)
    assert {r._id: (r.group_id, r.documents, r["keys"]) for r in found} == want and len(found) == len(want)
    assert want["c059"][:2] == ("c000", 60) and len({w[0] for w in want.values()}) > 20
    assert sightings.duplicate_sightings(docs.where("false")).count() == 0


def test_few_documents_are_compared_where_they_meet(spark, monkeypatch):
    """Made-up documents of a common and many rare species: only the common one goes through cubes."""
    draw = random.Random(5)
    names = ["Common"] * 200 + [f"Rare {n // 3}" for n in range(150)]
    rows = [(f"{n:03}", name, "2020-01-01", "Di", 10 + draw.random() * 0.05, 20 + draw.random() * 0.02) for n, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "_id string, species string, eventDate string, recordedBy string, decimalLatitude double, decimalLongitude double")
    located = sightings.located(docs)
    in_cubes = sightings.matches_in_cubes
    seen = []
    monkeypatch.setattr(sightings, "matches_in_cubes", lambda large, km: seen.append(large.count()) or in_cubes(large, km))
    found = {tuple(r) for r in sightings.connected(sightings.matches(located)).collect()}
    assert seen == [200] and found == {tuple(r) for r in sightings.connected(in_cubes(located)).collect()}
    assert any(int(r[0]) >= 200 for r in found)
