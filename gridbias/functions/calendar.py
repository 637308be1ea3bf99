"""Calendar attributes of a (year, month) pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(month) -> Column:
    """Full English name of a month number; NULL outside 1..12."""
    m = _col(month)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(m.between(1, 12), F.element_at(names, m))


def season(month) -> Column:
    """Meteorological season by month alone, the same in both hemispheres."""
    m = _col(month)
    return (F.when(m.isin(12, 1, 2), "Winter")
            .when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer")
            .otherwise("Fall"))


def decade(year) -> Column:
    """Year rounded down to a multiple of ten."""
    return (F.floor(_col(year) / 10) * 10).cast("bigint")
