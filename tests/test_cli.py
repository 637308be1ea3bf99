"""The command line writes a report as Parquet."""

import os

from gridbias.__main__ import main
from gridbias.plans import from_files
from tests.conftest import data_root


def test_report_command(spark, tmp_path):
    out = str(tmp_path / "summary")
    base = os.path.join(data_root(), "sf0.001")
    assert main(["report", "continent_summary", base, out]) == 0
    rows = spark.read.parquet(out).collect()
    assert {r.continent for r in rows} >= {"Europe", "Other"}
    assert sum(r.observations for r in rows) == from_files.bronze_to_silver(spark, base).count()
