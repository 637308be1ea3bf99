"""Repair records that silver rejects for unreadable positions or dates; set the others aside with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbias import schemas
from gridbias.functions.parsing import decimal_or_null
from gridbias.operators import clean

REPAIRED, QUARANTINED = "repaired", "quarantined"


def repair_rejected(docs: DataFrame) -> DataFrame:
    """Every stored document that fails the silver rules, after repair, with ``outcome`` and ``reasons``.

    Unreadable coordinates are read again with a comma as decimal point.  If the year or month fails
    its rule, both come from the beginning of ``eventDate`` (``2020-05...``), where it has one.  The
    rows have bronze's columns, so those repaired can join bronze on the way to silver; ``reasons``
    lists the rules that failed before.  Copies with the same ``_id`` count once.
    """
    raw = [F.col(c).alias(f"raw_{c}") for c in schemas.DOUBLE_FIELDS]
    bronze = clean.coerce_numeric(docs.select(*schemas.BRONZE_COLUMNS, *raw))
    rules = clean.quality_predicates()
    failed = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    rejected = bronze.withColumn("reasons", failed).where(F.size("reasons") > 0).dropDuplicates(["_id"])
    dated = F.col("eventDate").rlike("^[0-9]{4}-[0-9]{2}") \
        & F.arrays_overlap("reasons", F.array(*[F.lit(n) for n in ("year_null", "year_out_of_range", "month_invalid")]))
    mended = rejected.withColumns({
        **{c: F.coalesce(c, decimal_or_null(F.translate(f"raw_{c}", ",", "."))) for c in schemas.DOUBLE_FIELDS},
        "year": F.when(dated, F.substring("eventDate", 1, 4).try_cast("int")).otherwise(F.col("year")),
        "month": F.when(dated, F.substring("eventDate", 6, 2).try_cast("int")).otherwise(F.col("month"))})
    outcome = F.when(clean.passes_quality(), REPAIRED).otherwise(QUARANTINED)
    return mended.select(*schemas.BRONZE_COLUMNS, outcome.alias("outcome"), "reasons")
