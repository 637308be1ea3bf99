"""Streams over scrambled, multi-file input end where the batch jobs end, across restarts."""

import os
import time

import pyarrow.parquet as pq
import pytest
from gridbias.plans import from_files
from gridbias.plans.layers import Layers
from tests.compare import rows_of
from tests.conftest import data_root

N_FILES = 4


def _split(src_dir, dst_dir, name, n_files, reverse=True, sort_by=None):
    """Write a table as ``n_files`` files.  With ``reverse`` the last rows come first, so
    earlier versions of a key arrive after later ones; ``sort_by`` orders rows first."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if sort_by:
        t = t.sort_by(sort_by)
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = (t.num_rows + n_files - 1) // n_files
    chunks = [t.slice(i * size, size) for i in range(n_files)]
    if reverse:
        chunks = chunks[::-1]
    paths = []
    base = time.time() - 1000
    for i, c in enumerate(chunks):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(c, p)
        os.utime(p, (base + i, base + i))
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def scrambled(tmp_path_factory):
    src = os.path.join(data_root(), "odd")
    dst = str(tmp_path_factory.mktemp("scrambled"))
    _split(src, dst, "occurrence_docs", N_FILES)
    for name in ("continent_boxes", "harvest_runs", "occurrence_pages"):
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")),
                       os.path.join(dst, f"{name}.parquet"))
    return src, dst


def _same(a, b):
    cols = a.columns
    assert rows_of([r.asDict() for r in a.collect()], cols) == \
        rows_of([r.asDict() for r in b.select(*cols).collect()], cols)


def test_stream_cell_counts_equal_batch(spark, scrambled):
    src, dst = scrambled
    got = from_files.stream_cell_counts(spark, dst)
    lay = Layers(spark, src)
    from gridbias.operators import metrics
    want = metrics.coverage_by(lay.silver, ["grid_cell"], species="species", observer="observer_key",
                               year=None)
    _same(got, want)


def test_stream_bias_metrics_equal_batch(spark, scrambled):
    src, dst = scrambled
    _same(from_files.stream_bias_metrics(spark, dst), from_files.bias_metrics(spark, src))


def _read_from(df, folder):
    """The ``folder=<number>`` parts of the files behind ``df``."""
    return {part for path in df.inputFiles() for part in path.split("/") if part.startswith(f"{folder}=")}


def test_cell_counts_of_waiting_files_are_written_once(spark, scrambled):
    _, dst = scrambled
    together = from_files.stream_cell_counts(spark, dst)
    one_by_one = from_files.stream_cell_counts(spark, dst, files_per_batch=1)
    assert (_read_from(together, "version"), _read_from(one_by_one, "version")) == ({"version=0"}, {f"version={N_FILES - 1}"})
    _same(together, one_by_one)


def test_bias_table_of_waiting_files_is_published_once(spark, scrambled):
    _, dst = scrambled
    together = from_files.stream_bias_metrics(spark, dst)
    one_by_one = from_files.stream_bias_metrics(spark, dst, files_per_batch=1)
    assert (_read_from(together, "batch"), _read_from(one_by_one, "batch")) == ({"batch=0"}, {f"batch={N_FILES - 1}"})
    _same(together, one_by_one)


def test_waiting_page_files_are_loaded_together(spark, scrambled, tmp_path):
    src, _ = scrambled
    staged = str(tmp_path)
    _split(src, staged, "occurrence_pages", 3, reverse=False, sort_by="fetch_id")
    for name in ("occurrence_docs", "harvest_runs"):
        os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(staged, f"{name}.parquet"))
    together = from_files.stream_ingest_pages(spark, staged)
    assert _read_from(together, "batch") == {"batch=0"}
    _same(together, from_files.stream_ingest_pages(spark, staged, files_per_batch=1))
