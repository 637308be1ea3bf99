"""Cleaning of country codes and observer names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_country(c) -> Column:
    """NULL becomes 'UNKNOWN'; otherwise outer spaces removed and upper-cased."""
    x = _col(c)
    return F.when(x.isNull(), F.lit("UNKNOWN")).otherwise(F.upper(F.trim(x)))


def normalize_observer(c) -> Column:
    """NULL becomes 'anonymous'; otherwise outer spaces removed and lower-cased."""
    x = _col(c)
    return F.when(x.isNull(), F.lit("anonymous")).otherwise(F.lower(F.trim(x)))
