"""Command line: ``python -m gridbias <command> ...``, or on a cluster
``spark-submit --py-files gridbias.zip gridbias/__main__.py <command> ...``.

Commands:
  refresh  INPUT ROOT [--minimum N] [--on-low abort|continue]   weekly full refresh
  load     INPUT COLLECTION SUMMARY                             replay captured load runs
  harvest  URL COLLECTION SUMMARY [--total N] [--resume-from N] [--taxon N] [--page-size N]
                                                                fetch from the search service and load
  report   NAME INPUT OUTPUT                                    write one report as Parquet
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from gridbias.functions.geo import load_boxes
from gridbias.operators import clean
from gridbias.plans import from_files, loading, refresh
from gridbias.schemas import RUNS_SCHEMA
from gridbias.session import build_session
from gridbias.sources import tables
from gridbias.sources.pages import OFFSET_CAP


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gridbias")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("input")
    r.add_argument("root")
    r.add_argument("--minimum", type=int, default=90_000)
    r.add_argument("--on-low", choices=["abort", "continue"], default="abort")
    ld = sub.add_parser("load")
    ld.add_argument("input")
    ld.add_argument("collection")
    ld.add_argument("summary")
    hv = sub.add_parser("harvest")
    hv.add_argument("url", help="template with {offset}, {limit} and {taxon}")
    hv.add_argument("collection")
    hv.add_argument("summary")
    hv.add_argument("--total", type=int, default=OFFSET_CAP)
    hv.add_argument("--resume-from", type=int, default=0)
    hv.add_argument("--taxon", type=int, default=212)
    hv.add_argument("--page-size", type=int, default=300)
    hv.add_argument("--pause", type=float, default=1.0, help="seconds between pages")
    rp = sub.add_parser("report")
    rp.add_argument("name")
    rp.add_argument("input")
    rp.add_argument("output")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        catalog = refresh.Catalog(spark, args.root)
        boxes = tables.read_boxes(spark, args.input)
        out = refresh.weekly_refresh(catalog, tables.read_docs(spark, args.input), boxes,
                                     args.minimum, args.on_low)
        out.show(truncate=False)
        if out.count() > 1:
            silver = catalog.table("silver", "silver_occurrences")
            clean.continent_summary(silver, load_boxes(boxes, max_order=6)).show(truncate=False)
    elif args.command == "load":
        out = loading.load_runs(spark, tables.read_pages(spark, args.input), tables.read_runs(spark, args.input),
                                loading.open_collection(spark, args.collection), args.summary)
        out.show(truncate=False)
    elif args.command == "harvest":
        now = dt.datetime.now(dt.timezone.utc)
        run = (int(now.timestamp()), now, None, args.total, args.resume_from, args.page_size, args.taxon, "manual")
        loading.harvest_service(spark, spark.createDataFrame([run], RUNS_SCHEMA), args.url,
                                loading.open_collection(spark, args.collection), args.summary, pause=args.pause).show(truncate=False)
    else:
        report = getattr(from_files, args.name, None)
        if report is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name}")
        report(spark, args.input).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
