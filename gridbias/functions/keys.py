"""Hashed surrogate keys: lower-case hex MD5 of the UTF-8 text of the natural key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def species_key(species) -> Column:
    return F.md5(_col(species))


def geo_key(grid_cell) -> Column:
    return F.md5(_col(grid_cell))


def date_key(year, month) -> Column:
    """MD5 of 'year-month' in plain decimals, e.g. '2021-5'."""
    return F.md5(F.concat(_col(year).cast("string"), F.lit("-"), _col(month).cast("string")))
