"""Scan the input tables with declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` below a base folder (any
Hadoop-compatible URI).  Declaring the schema skips inference and keeps the types stable,
and Parquet gives column pruning and filter pushdown for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridbias import schemas

DECLARED = {
    "occurrence_docs": schemas.DOCS_SCHEMA,
    "occurrence_pages": schemas.PAGES_SCHEMA,
    "harvest_runs": schemas.RUNS_SCHEMA,
    "continent_boxes": schemas.BOXES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table; known tables use their declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(base_dir, name))


def read_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw document collection: 19 text fields, load time and store id."""
    return read_table(spark, base_dir, "occurrence_docs")


def read_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "occurrence_pages")


def read_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "harvest_runs")


def read_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "continent_boxes")


def stream_path(base_dir: str, name: str) -> str:
    """A path the file stream source accepts for one table.

    A stream source needs a directory or a glob; this glob matches the table whether it is a
    single Parquet file or a folder of files.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


#: Size of the files that a stream with work waiting takes in one micro-batch.
BATCH_BYTES = 512 * 1024 ** 2


def read_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream a table's files in order, ``files_per_batch`` files per micro-batch.

    With None, a micro-batch takes files up to ``BATCH_BYTES``: each costs some jobs however little it
    holds, so a table of many small files isn't worked off file by file.
    """
    reader = spark.readStream.schema(DECLARED[name])
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(base_dir, name))
