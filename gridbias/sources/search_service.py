"""Parallel fetching of an offset-paged occurrence search service as a Spark data source.

The source produces the page log that the loader consumes: one row per fetch attempt, with
the response body.  Offsets from ``resume_from`` up to the run's bound are split into
ranges, one input partition per range, so a cluster fetches ranges in parallel; keep
``partitions`` small enough to respect the service's rate limits.

Each page gets up to ``max_attempts`` attempts.  The wait before the next attempt grows
linearly with the attempt number: ``wait_503`` seconds per attempt after a 503,
``wait_timeout`` after a timeout, ``wait_connection`` after a connection error; any other
status is recorded and ends the range, as a failed request ends a serial load.  A range
also ends at its first page with an empty ``results`` array.  A partition cannot see
another's empty page; the resolution of the log drops pages after a run's first empty one.

Options: ``url`` (required: a template with ``{offset}``, ``{limit}`` and ``{taxon}``, whose
query string carries the scope filters such as presence, coordinates and geospatial issues;
``http(s)://`` or ``file://``; ``{run}`` and ``{attempt}`` may tell the service which request it is),
``harvest_id``, ``total`` (default 100000), ``resume_from`` (0),
``page_size`` (300), ``taxon`` (212), ``partitions`` (1), ``max_attempts`` (5),
``wait_503`` (30), ``wait_timeout`` (20), ``wait_connection`` (15), ``pause`` (1.0 seconds
between pages), ``request_timeout`` (60).
"""

from __future__ import annotations

import datetime as dt
import json
import socket
import time
import urllib.error
import urllib.request
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from gridbias.session import materialize
from gridbias.sources.pages import OFFSET_CAP

PAGE_LOG_SCHEMA = ("fetch_id bigint, harvest_id bigint, page_offset bigint, page_limit int, "
                   "attempt int, fetched_at timestamp, status_code int, error string, body string")



class OffsetRange(InputPartition):
    def __init__(self, first: int, stop: int):
        super().__init__((first, stop))
        self.first = first
        self.stop = stop


def _fetch(url: str, timeout: float):
    """One request: (status, error, body); status is None when no response came."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            return getattr(resp, "status", None) or 200, None, body
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp else None
        return e.code, e.reason if isinstance(e.reason, str) else str(e.reason), body
    except (socket.timeout, TimeoutError) as e:
        return None, f"timeout: {e}", None
    except (urllib.error.URLError, ConnectionError, OSError) as e:
        return None, f"connection: {e}", None


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _has_results(body: str | None) -> bool | None:
    """True/False for a readable page with non-empty/empty results; None if unreadable."""
    try:
        doc = json.loads(body, parse_constant=_no_constant)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
        return None
    return len(doc["results"]) > 0


class SearchPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        o = {k.lower(): v for k, v in options.items()}
        if "url" not in o:
            raise ValueError("the search_pages source needs a 'url' option")
        self.url = o["url"]
        self.harvest_id = int(o.get("harvest_id", 0))
        self.total = min(int(o.get("total", OFFSET_CAP)), OFFSET_CAP)
        self.resume_from = int(o.get("resume_from", 0))
        self.page_size = int(o.get("page_size", 300))
        self.taxon = int(o.get("taxon", 212))
        self.partitions_wanted = max(1, int(o.get("partitions", 1)))
        self.max_attempts = int(o.get("max_attempts", 5))
        self.waits = {"503": float(o.get("wait_503", 30)), "timeout": float(o.get("wait_timeout", 20)),
                      "connection": float(o.get("wait_connection", 15))}
        self.pause = float(o.get("pause", 1.0))
        self.request_timeout = float(o.get("request_timeout", 60))

    def _offsets(self) -> list[int]:
        return list(range(self.resume_from, self.total, self.page_size))

    def partitions(self):
        offsets = self._offsets()
        if not offsets:
            return [OffsetRange(0, 0)]
        n = min(self.partitions_wanted, len(offsets))
        per = -(-len(offsets) // n)
        return [OffsetRange(offsets[i], offsets[min(i + per, len(offsets)) - 1] + self.page_size)
                for i in range(0, len(offsets), per)]

    def read(self, partition: OffsetRange):
        for offset in range(partition.first, min(partition.stop, self.total), self.page_size):
            page_rows, outcome = self._page(offset)
            yield from page_rows
            if outcome in ("empty", "stop"):
                return
            time.sleep(self.pause)

    def _page(self, offset: int):
        rows = []
        for attempt in range(1, self.max_attempts + 1):
            url = self.url.format(offset=offset, limit=self.page_size, taxon=self.taxon, run=self.harvest_id, attempt=attempt)
            status, error, body = _fetch(url, self.request_timeout)
            fetched = dt.datetime.now(dt.timezone.utc)
            fetch_id = ((self.harvest_id * (OFFSET_CAP + 1) + offset) * (self.max_attempts + 1)) + attempt
            rows.append((fetch_id, self.harvest_id, offset, self.page_size, attempt, fetched,
                         status, error, body))
            if status == 200:
                found = _has_results(body)
                if found is not None:
                    return rows, ("ok" if found else "empty")
            if status in (200, 503):  # an unreadable body is a failure of the service as well
                kind = "503"
            elif status is None and error and error.startswith("timeout"):
                kind = "timeout"
            elif status is None:
                kind = "connection"
            else:
                return rows, "stop"
            if attempt < self.max_attempts:
                time.sleep(attempt * self.waits[kind])
        return rows, "lost"


class SearchPagesSource(DataSource):
    """``spark.read.format("search_pages")``: the page log of one load run."""

    @classmethod
    def name(cls) -> str:
        return "search_pages"

    def schema(self) -> str:
        return PAGE_LOG_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return SearchPagesReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(SearchPagesSource)


def fetch_runs(spark, runs: DataFrame, url: str, **options) -> DataFrame:
    """Fetch the pages of some load runs now; returns the page log, written to shared storage.

    A run's pages are fetched one after another, which spares the service, and runs side by side.
    ``options`` are those of the source.  Writing the log first means that no later step sends a
    request again.
    """
    register(spark)
    logs = []
    for run in runs.orderBy("started_at", "harvest_id").collect():  # one row for each run
        asked = {"url": url, "harvest_id": run.harvest_id, "total": run.requested_total, "resume_from": run.resume_from,
                 "page_size": run.page_size, "taxon": run.class_key, **options}
        logs.append(spark.read.format("search_pages").options(**{k: str(v) for k, v in asked.items()}).load())
    return materialize(reduce(DataFrame.unionByName, logs, spark.createDataFrame([], PAGE_LOG_SCHEMA)), "fetched_pages")
