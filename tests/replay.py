"""A plain-Python, one-record-at-a-time replay of the loader, used as the expected result in tests."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

from gridbias.schemas import RECORD_FIELDS

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
CAP = 100_000


class Num(str):
    """Literal text of a JSON number."""


class IntNum(Num):
    pass


def _reject(_):
    raise ValueError("not JSON")


def parse(body):
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_float=Num, parse_int=IntNum, parse_constant=_reject)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
        return None
    if not all(isinstance(e, dict) for e in doc["results"]):
        return None
    return doc


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def decimal_ok(v) -> bool:
    if v is None:
        return False
    t = v.strip(" ")
    if not DECIMAL.fullmatch(t):
        return False
    f = float(t)
    return f == f and abs(f) != float("inf")


def table(base_dir, name):
    return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()


def replay(base_dir):
    runs = {r["harvest_id"]: r for r in table(base_dir, "harvest_runs")}
    attempts = defaultdict(list)
    for a in table(base_dir, "occurrence_pages"):
        attempts[(a["harvest_id"], a["page_offset"])].append(a)
    docs = table(base_dir, "occurrence_docs")

    pages = {}
    for (h, o), atts in attempts.items():
        run = runs.get(h)
        if run is None:
            continue
        bound = min(run["requested_total"], CAP)
        if not (run["resume_from"] <= o < bound):
            continue
        atts = sorted(atts, key=lambda a: a["attempt"])
        resp, doc = None, None
        for a in atts:
            if a["status_code"] == 200:
                d = parse(a["body"])
                if d is not None:
                    resp, doc = a, d
                    break
        pages[(h, o)] = dict(bound=bound, atts=atts, resp=resp, doc=doc)
    cut = {}
    for (h, o), p in pages.items():
        if p["resp"] is not None and len(p["doc"]["results"]) == 0:
            cut[h] = min(cut.get(h, o), o)
    pages = {k: p for k, p in pages.items() if k[0] not in cut or k[1] <= cut[k[0]]}

    scan, entries = {}, []
    for (h, o), p in pages.items():
        if p["resp"] is None:
            scan[(h, o)] = ("lost", len(p["atts"]), None, None, False)
            continue
        n = len(p["doc"]["results"])
        keep = min(n, p["bound"] - o)
        upto = sum(1 for a in p["atts"] if a["attempt"] <= p["resp"]["attempt"])
        scan[(h, o)] = ("ok", upto, keep, p["resp"]["fetched_at"], n == 0)
        for i, e in enumerate(p["doc"]["results"][:keep]):
            row = {f: text(e.get(f)) for f in RECORD_FIELDS}
            ck = e.get("classKey")
            row["classKey"] = int(ck) if isinstance(ck, IntNum) else None
            g = e.get("hasGeospatialIssue")
            row["hasGeospatialIssue"] = g if isinstance(g, bool) else None
            row.update(harvest_id=h, page_offset=o, entry_index=i, response_at=p["resp"]["fetched_at"])
            entries.append(row)

    def scoped(e):
        return (e["classKey"] is not None and e["classKey"] == runs[e["harvest_id"]]["class_key"]
                and e["occurrenceStatus"] == "PRESENT" and decimal_ok(e["decimalLatitude"])
                and decimal_ok(e["decimalLongitude"]) and e["hasGeospatialIssue"] is False)

    in_scope = [e for e in entries if scoped(e)]
    stored = {d["occurrenceKey"] for d in docs}
    order = sorted(runs.values(), key=lambda r: (r["started_at"], r["harvest_id"]))
    summary = {h: dict(inserted=0, skipped=0, failed=0, pages_ok=0, pages_lost=0) for h in runs}
    for (h, o), s in scan.items():
        if s[0] == "ok":
            summary[h]["pages_ok"] += 1
        else:
            summary[h]["pages_lost"] += 1
            summary[h]["failed"] += max(a["page_limit"] for a in pages[(h, o)]["atts"])
    inserted = []
    by_run = defaultdict(list)
    for e in in_scope:
        by_run[e["harvest_id"]].append(e)
    for run in order:
        h = run["harvest_id"]
        for e in sorted(by_run[h], key=lambda e: (e["page_offset"], e["entry_index"])):
            k = e["occurrenceKey"]
            if k is None:
                summary[h]["failed"] += 1
            elif k in stored:
                summary[h]["skipped"] += 1
            else:
                stored.add(k)
                summary[h]["inserted"] += 1
                inserted.append(e)
    return dict(runs=runs, scan=scan, entries=entries, in_scope=in_scope, inserted=inserted,
                summary=summary, docs=docs)
