"""Keep a raw collection in step with the service: add new records and replace those it corrected.

Corrections are stored beside the documents, which are never rewritten.  Reading puts the latest
correction of a key in the place of its documents, so a load costs what changed and not what is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridbias import schemas
from gridbias.operators import corrections, harvest
from gridbias.session import materialize
from gridbias.sources import pages as page_source
from gridbias.streaming.state import read_or_empty

CHANGES = "load bigint, action string, last_interpreted timestamp, changed_fields array<string>"


class CorrectedCollection:
    """A collection of documents and the corrections to it below one folder."""

    def __init__(self, spark: SparkSession, root: str, documents: DataFrame):
        self.spark, self.stored = spark, documents.select(*harvest.DOC_COLUMNS)
        self.path = f"{root.rstrip('/')}/corrections"

    def changes(self) -> DataFrame:
        """All corrections so far, numbered by load."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.DOCS_SCHEMA)
        return read_or_empty(self.spark, self.path, f"{columns}, {CHANGES}")

    def documents(self) -> DataFrame:
        """The collection as it stands."""
        latest = Window.partitionBy(schemas.KEY).orderBy(F.col("load").desc())
        current = self.changes().withColumn("n", F.row_number().over(latest)).where("n = 1").select(*harvest.DOC_COLUMNS)
        # Documents without a key are never corrected, and an anti-join keeps them.
        return self.stored.join(current.select(schemas.KEY), schemas.KEY, "left_anti").select(*harvest.DOC_COLUMNS).unionByName(current)

    def mark(self) -> dt.datetime | None:
        """The latest time at which the service worked on a loaded record; the next load asks for changes from then on."""
        return self.changes().agg(F.max("last_interpreted")).first()[0]

    def load(self, pages: DataFrame, runs: DataFrame) -> DataFrame:
        """Take over what captured pages add or correct; returns the documents written."""
        log = page_source.parse_log(pages)
        scoped = harvest.scope_filter(page_source.unpack_pages(log, runs), runs)
        number = self.changes().agg(F.coalesce(F.max("load"), F.lit(0)) + 1).first()[0]
        found = materialize(corrections.changed_documents(scoped, self.documents()).withColumn("load", F.lit(number).cast("bigint")), "corrections")
        found.write.mode("append").parquet(self.path)
        return found
