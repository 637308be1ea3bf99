"""Incremental silver: merge documents ingested after a high-water mark into silver.

Silver keeps, per key, the earliest-ingested valid version.  A refresh reads only rows
ingested after the stored mark (the filter reaches the Parquet scan), picks the best new
version per key, and recomputes only the keys the increment touches: rows of untouched keys
are carried over without a shuffle.  Each refresh writes a new silver version and records
(version, mark) in a small log, so a failed refresh leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbias import schemas
from gridbias.operators import clean
from gridbias.streaming.state import read_or_empty

MARKS_SCHEMA = "version bigint, mark timestamp"


class SilverStore:
    """Versioned silver table plus its mark log below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.root}/silver/version={version}"

    def current(self) -> tuple[int, dt.datetime] | None:
        marks = read_or_empty(self.spark, f"{self.root}/marks", MARKS_SCHEMA)
        row = marks.orderBy(F.col("version").desc(), F.col("mark").desc()).limit(1).first()
        return None if row is None else (int(row.version), row.mark)

    def silver(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise RuntimeError("silver has not been built yet")
        return self.spark.read.parquet(self._version_path(cur[0]))

    def _record(self, version: int, mark) -> None:
        self.spark.createDataFrame([(version, mark)], MARKS_SCHEMA).write.mode("append").parquet(f"{self.root}/marks")

    def _commit(self, df: DataFrame, version: int, mark) -> DataFrame:
        df.write.mode("overwrite").parquet(self._version_path(version))
        self._record(version, mark)
        return self.spark.read.parquet(self._version_path(version))

    def build(self, bronze: DataFrame, mark: dt.datetime) -> DataFrame:
        """First version: silver over rows ingested at or before ``mark``."""
        older = bronze.where(F.col("_ingested_at") <= F.lit(mark))
        return self._commit(clean.bronze_to_silver(older), 0, mark)

    def refresh(self, bronze: DataFrame) -> DataFrame:
        """Merge rows ingested after the current mark; returns the silver version that then holds.

        The mark moves past invalid rows too, so that they are read only once; if all new rows are
        invalid, silver stays as it is.
        """
        version, mark = self.current()
        rows = bronze.where(F.col("_ingested_at") > F.lit(mark))
        newer = clean.quality_filter(rows)
        newest, valid = rows.agg(F.max("_ingested_at"), F.count_if(clean.passes_quality())).first()
        if newest is None:
            return self.silver()
        if not valid:
            self._record(version, newest)
            return self.silver()
        merged = merge_into_silver(self.silver(), newer)
        return self._commit(merged, version + 1, newest)


def merge_into_silver(silver: DataFrame, new_valid: DataFrame) -> DataFrame:
    """Silver after adding valid rows: per key the earliest ``_ingested_at`` (then ``_id``).

    Only keys present in the increment are regrouped; the increment's keys are usually few,
    so the planner can broadcast them and leave the bulk of silver where it is.
    """
    key = schemas.KEY
    best_new = clean.first_stored_per_key(new_valid.select(*schemas.BRONZE_COLUMNS))
    touched = best_new.select(key)
    keep = silver.join(touched, key, "left_anti")
    old_of_touched = silver.join(touched, key, "left_semi").select(*schemas.BRONZE_COLUMNS)
    winners = clean.first_stored_per_key(old_of_touched.unionByName(best_new))
    return keep.select(*schemas.SILVER_COLUMNS).unionByName(
        clean.add_silver_columns(winners).select(*schemas.SILVER_COLUMNS))
