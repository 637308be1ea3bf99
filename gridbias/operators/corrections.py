"""Which search results are new to a collection, or were changed by the service since they were stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbias import schemas
from gridbias.operators import harvest
from gridbias.session import materialize

KEY = schemas.KEY
#: A date-time with its offset, such as 2026-02-19T14:54:19.000+00:00.
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def interpreted_at(text: str = "lastInterpreted") -> Column:
    """When the service last worked on a record; NULL if that is missing or unreadable."""
    return F.when(F.col(text).rlike(DATE_TIME), F.col(text).try_cast("timestamp"))


def newest_entries(entries: DataFrame) -> DataFrame:
    """The entry of each key that the service worked on last; ties go to the first run, page and place."""
    place = ["harvest_id", "page_offset", "entry_index"]
    others = [c for c in schemas.RECORD_FIELDS if c != KEY]
    latest = F.max(F.struct(interpreted_at().alias("last_interpreted"), *[(-F.col(c)).alias(c) for c in place], "response_at", *others))
    found = entries.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(latest.alias("e"))
    return found.select(KEY, "e.last_interpreted", "e.response_at", *[(-F.col(f"e.{c}")).alias(c) for c in place],
                        *[F.col(f"e.`{c}`") for c in others])


def changed_documents(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents to write so that ``docs`` holds what the entries say, one per new or changed key.

    A key's stored document is the one with the latest load time.  An entry replaces it if the service
    worked on the record later than that; entries without a readable time only add missing keys.  The
    new document takes the entry's time as its load time and keeps the id of the one that it replaces.
    ``action`` is ``inserted`` or ``updated``, and ``changed_fields`` names the fields that an update changes.
    """
    newest = materialize(newest_entries(entries), "newest_entries")
    fields = [F.col(c) for c in schemas.RECORD_FIELDS]
    stored = docs.join(newest.select(KEY), KEY, "left_semi").groupBy(KEY).agg(
        F.min(F.struct((-F.unix_micros("_ingested_at")).alias("age"), "_id", F.struct("_ingested_at", *fields).alias("doc"))).alias("stored"))
    both = newest.join(stored, KEY, "left")
    is_new = F.col("stored").isNull()
    differing = F.array_compact(F.array(*[F.when(~F.col(f"`{c}`").eqNullSafe(F.col(f"stored.doc.`{c}`")), F.lit(c))
                                          for c in sorted(schemas.RECORD_FIELDS)]))
    return both.where(is_new | (F.col("last_interpreted") > F.col("stored.doc._ingested_at"))).select(
        *fields, F.coalesce("last_interpreted", "response_at").alias("_ingested_at"),
        F.coalesce("stored._id", harvest.document_id("harvest_id", "page_offset", "entry_index")).alias("_id"),
        F.when(is_new, "inserted").otherwise("updated").alias("action"), "last_interpreted",
        F.when(~is_new, differing).alias("changed_fields"))
