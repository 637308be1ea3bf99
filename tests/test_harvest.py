"""The distributed loader equals a sequential replay, on real folders and crafted pages."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridbias import schemas
from gridbias.plans import from_files
from tests import replay
from tests.compare import norm
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _naive(t):
    return norm(t)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    base = os.path.join(data_root(), request.param)
    return base, replay.replay(base)


def test_paged_scan(spark, folder):
    base, ref = folder
    got = {(r.harvest_id, r.page_offset): (r.outcome, r.attempts, r.entries, _naive(r.fetched_at), r.is_empty)
           for r in from_files.paged_scan(spark, base).collect()}
    want = {k: (v[0], v[1], v[2], _naive(v[3]), v[4]) for k, v in ref["scan"].items()}
    assert got == want


def test_unpack_pages_keeps_literal_text(spark, folder):
    base, ref = folder
    cols = ["harvest_id", "page_offset", "entry_index", *schemas.RECORD_FIELDS, "classKey",
            "hasGeospatialIssue"]
    got = sorted(tuple(r[c] for c in cols) for r in from_files.unpack_pages(spark, base).collect())
    want = sorted(tuple(e[c] for c in cols) for e in ref["entries"])
    assert got == want


def test_scope_filter(spark, folder):
    base, ref = folder
    got = sorted((r.harvest_id, r.page_offset, r.entry_index)
                 for r in from_files.scope_filter(spark, base).collect())
    want = sorted((e["harvest_id"], e["page_offset"], e["entry_index"]) for e in ref["in_scope"])
    assert got == want


def test_ingest_and_summary(spark, folder):
    base, ref = folder
    got = {r.occurrenceKey: (r.species, r.decimalLatitude, _naive(r._ingested_at))
           for r in from_files.ingest_harvests(spark, base).collect()}
    want = {e["occurrenceKey"]: (e["species"], e["decimalLatitude"], _naive(e["response_at"]))
            for e in ref["inserted"]}
    assert got == want
    summary = {r.harvest_id: r.asDict() for r in from_files.load_summary(spark, base).collect()}
    for h, s in ref["summary"].items():
        assert {k: summary[h][k] for k in s} == s, h
    assert sum(s["inserted"] for s in summary.values()) == len(want)


def test_inserted_ids_are_fresh(spark, folder):
    base, ref = folder
    rows = from_files.ingest_harvests(spark, base).collect()
    ids = [r._id for r in rows]
    assert len(set(ids)) == len(ids)
    assert all(len(i) == 24 and all(c in "0123456789abcdef" for c in i) for i in ids)
    assert not set(ids) & {d["_id"] for d in ref["docs"]}


def test_collection_after_harvests(spark, folder):
    base, ref = folder
    got = {r.occurrenceKey: (r.stored_rows, r.inserted_by)
           for r in from_files.collection_after_harvests(spark, base).collect()}
    stored = {}
    for d in ref["docs"]:
        stored[d["occurrenceKey"]] = stored.get(d["occurrenceKey"], 0) + 1
    want = {k: (n, None) for k, n in stored.items()}
    want.update({e["occurrenceKey"]: (0, e["harvest_id"]) for e in ref["inserted"]})
    assert got == want


def test_resume_harvest_equals_its_share_of_the_full_load(spark, folder):
    base, ref = folder
    restarts = sorted(h for h, r in ref["runs"].items() if r["resume_from"] > 0)
    got = {r.occurrenceKey for r in from_files.resume_harvest(spark, base).collect()}
    want = {e["occurrenceKey"] for e in ref["inserted"] if restarts and e["harvest_id"] == restarts[0]}
    assert got == want


# ---- crafted page log (made up for the test) ----------------------------------------------

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _entry(key, lat="50.0", cls=212, status="PRESENT", issue="false"):
    k = "null" if key is None else json.dumps(key)
    return (f'{{"occurrenceKey":{k},"classKey":{cls},"species":"Sp {key}","decimalLatitude":{lat},'
            f'"decimalLongitude":1.5,"year":2020,"month":5,"occurrenceStatus":"{status}",'
            f'"hasGeospatialIssue":{issue},"datasetKey":"x","issues":[]}}')


def _body(*entries):
    return '{"offset":0,"limit":3,"endOfRecords":false,"results":[' + ",".join(entries) + "]}"


@pytest.fixture(scope="module")
def crafted(tmp_path_factory):
    d = tmp_path_factory.mktemp("crafted")
    t = [T0 + dt.timedelta(minutes=i) for i in range(20)]
    pages = [
        # run 1: timeout then success; truncated body then four 503s (lost); short last page
        (1, 1, 0, 3, 1, t[0], None, "read timeout", None),
        (2, 1, 0, 3, 2, t[1], 200, None, _body(_entry("A", lat="50.10"), _entry("B", lat='"51,2"'),
                                                _entry(None))),
        (3, 1, 3, 3, 1, t[2], 200, None, '{"offset":3,"results":[{"occurrenceKey":"Q"'),
        *[(3 + i, 1, 3, 3, 1 + i, t[2 + i], 503, "Service Unavailable", "<html>503</html>")
          for i in range(1, 5)],
        (8, 1, 6, 3, 1, t[7], 200, None, _body(_entry("C"), _entry("D"))),
        # run 2: repeats, a duplicate within the page, an empty page, then a page after it
        (9, 2, 0, 3, 1, t[8], 200, None, _body(_entry("A"), _entry("F", lat=" 2.5E1 "), _entry("F"))),
        (10, 2, 3, 3, 1, t[9], 200, None, '{"offset":3,"results":[]}'),
        (11, 2, 6, 3, 1, t[10], 200, None, _body(_entry("G"))),
    ]
    pages_schema = pa.schema([("fetch_id", pa.int64()), ("harvest_id", pa.int64()),
                              ("page_offset", pa.int64()), ("page_limit", pa.int32()),
                              ("attempt", pa.int32()), ("fetched_at", pa.timestamp("us", tz="UTC")),
                              ("status_code", pa.int32()), ("error", pa.string()), ("body", pa.string())])
    pq.write_table(pa.Table.from_pylist([dict(zip(pages_schema.names, p)) for p in pages],
                                        schema=pages_schema), d / "occurrence_pages.parquet")
    runs_schema = pa.schema([("harvest_id", pa.int64()), ("started_at", pa.timestamp("us", tz="UTC")),
                             ("finished_at", pa.timestamp("us", tz="UTC")), ("requested_total", pa.int64()),
                             ("resume_from", pa.int64()), ("page_size", pa.int32()),
                             ("class_key", pa.int32()), ("trigger", pa.string())])
    runs = [(1, t[0], t[7], 7, 0, 3, 212, "schedule"), (2, t[8], None, 7, 0, 3, 212, "manual")]
    pq.write_table(pa.Table.from_pylist([dict(zip(runs_schema.names, r)) for r in runs],
                                        schema=runs_schema), d / "harvest_runs.parquet")
    doc_fields = [(n, pa.string()) for n in schemas.RECORD_FIELDS]
    docs_schema = pa.schema(doc_fields + [("_ingested_at", pa.timestamp("us", tz="UTC")), ("_id", pa.string())])
    doc = {n: None for n in schemas.RECORD_FIELDS}
    doc.update(occurrenceKey="C", _ingested_at=T0, _id="0" * 24)
    pq.write_table(pa.Table.from_pylist([doc], schema=docs_schema), d / "occurrence_docs.parquet")
    return str(d)


def test_crafted_pages(spark, crafted):
    scan = {(r.harvest_id, r.page_offset): (r.outcome, r.attempts, r.entries, r.is_empty)
            for r in from_files.paged_scan(spark, crafted).collect()}
    assert scan == {(1, 0): ("ok", 2, 3, False), (1, 3): ("lost", 5, None, False),
                    (1, 6): ("ok", 1, 1, False), (2, 0): ("ok", 1, 3, False),
                    (2, 3): ("ok", 1, 0, True)}
    entries = {(r.harvest_id, r.page_offset, r.entry_index): r
               for r in from_files.unpack_pages(spark, crafted).collect()}
    assert entries[(1, 0, 0)].decimalLatitude == "50.10"
    assert entries[(1, 0, 1)].decimalLatitude == "51,2"
    assert entries[(2, 0, 1)].decimalLatitude == "2.5E1"
    assert (1, 6, 1) not in entries
    inserted = {r.occurrenceKey for r in from_files.ingest_harvests(spark, crafted).collect()}
    assert inserted == {"A", "F"}
    summary = {r.harvest_id: (r.inserted, r.skipped, r.failed, r.pages_ok, r.pages_lost)
               for r in from_files.load_summary(spark, crafted).collect()}
    assert summary == {1: (1, 1, 4, 2, 1), 2: (1, 2, 0, 2, 0)}
    report = {r.harvest_id: r for r in from_files.page_fetch_report(spark, crafted).collect()}
    assert (report[1].pages, report[1].attempts, report[1].retried_pages, report[1].bad_bodies) == (3, 8, 1, 1)
    point = {r.harvest_id: (r.last_offset, r.resume_offset, r.resumed_by)
             for r in from_files.resume_point(spark, crafted).collect()}
    assert point == {2: (6, 9, None)}
