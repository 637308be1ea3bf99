"""Store repaired records beside bronze, where silver takes them up, and the others in quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbias import schemas
from gridbias.operators import clean, repair
from gridbias.plans.refresh import Catalog
from gridbias.session import materialize


def store_repairs(cat: Catalog, docs: DataFrame) -> DataFrame:
    """Write ``bronze.repaired_occurrences`` and ``bronze.quarantined_occurrences``; returns the rows of both."""
    cat.create_namespaces()
    found = materialize(repair.repair_rejected(docs), "repairs")
    repaired = F.col("outcome") == repair.REPAIRED
    cat.overwrite(found.where(repaired).select(*schemas.BRONZE_COLUMNS), "bronze", "repaired_occurrences")
    cat.overwrite(found.where(~repaired), "bronze", "quarantined_occurrences")
    return found


def silver_with_repairs(cat: Catalog, bronze: DataFrame) -> DataFrame:
    """Silver from bronze and the stored repairs; a repaired record competes for its key like any other."""
    return clean.bronze_to_silver(bronze.select(*schemas.BRONZE_COLUMNS).unionByName(cat.table("bronze", "repaired_occurrences")))
