"""Grid, hemisphere, label and continent expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The integer bin columns hold bins in this range; a coordinate beyond it has no bin.
INT_MIN, INT_MAX = -2**31, 2**31 - 1
#: Boxes tested by one CASE expression; more are searched in a list.
FOLDED_BOXES = 100


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grid_bin(c, size: int = 5) -> Column:
    """Largest multiple of ``size`` not above the coordinate (so -0.01 gives -5).

    ``floor(x / size) * size`` is corrected by one step where floating-point division
    rounds across a multiple.
    """
    # Values far outside are cleared first, so that the multiplication can't overflow.
    x = F.when(_col(c).between(INT_MIN - size, INT_MAX + size), _col(c))
    raw = F.floor(x / F.lit(float(size))) * F.lit(size)
    fixed = (F.when(raw > x, raw - size)
             .when(raw + size <= x, raw + size)
             .otherwise(raw))
    return F.when(fixed.between(INT_MIN, INT_MAX), fixed.cast("int"))


def grid_cell_id(lat_bin, lon_bin) -> Column:
    """Cell id such as '50_-5'."""
    return F.concat(_col(lat_bin).cast("string"), F.lit("_"), _col(lon_bin).cast("string"))


def hemisphere(lat) -> Column:
    """'Northern' when latitude >= 0 (including -0), else 'Southern'."""
    x = _col(lat)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(x >= 0, "Northern").otherwise("Southern")


def grid_label(lat_bin, lon_bin) -> Column:
    """Display label such as '50N / 5W'; zero counts as N and E."""
    la, lo = _col(lat_bin), _col(lon_bin)
    return F.concat(
        F.abs(la).cast("string"), F.when(la >= 0, "N").otherwise("S"),
        F.lit(" / "),
        F.abs(lo).cast("string"), F.when(lo >= 0, "E").otherwise("W"),
    )


def load_boxes(boxes: DataFrame, max_order: int | None = None) -> list[tuple]:
    """The ordered continent boxes as a list; a lookup table that doesn't grow with the observations."""
    df = boxes
    if max_order is not None:
        df = df.where(F.col("box_order") <= max_order)
    rows = df.select("box_order", "continent", "lat_bin_min", "lat_bin_max", "lon_bin_min", "lon_bin_max").orderBy("box_order").collect()
    return [tuple(r) for r in rows]


def continent_of(lat_bin, lon_bin, boxes: list[tuple], other: str = "Other") -> Column:
    """First box (lowest order) whose inclusive bounds contain both bins, else ``other``.

    Folding a few boxes into one CASE expression keeps the lookup inside generated code
    instead of a join; many boxes become a constant list that is searched in order.
    """
    la, lo = _col(lat_bin), _col(lon_bin)
    if len(boxes) > FOLDED_BOXES:
        kind = "array<struct<name: string, south: int, north: int, west: int, east: int>>"
        keys = ("name", "south", "north", "west", "east")
        listed = F.from_json(F.lit(json.dumps([dict(zip(keys, b[1:])) for b in boxes])), kind)
        found = F.filter(listed, lambda b: la.between(b.south, b.north) & lo.between(b.west, b.east))
        return F.coalesce(F.get(found, F.lit(0))["name"], F.lit(other))
    expr = None
    for _order, name, la_min, la_max, lo_min, lo_max in boxes:
        cond = la.between(la_min, la_max) & lo.between(lo_min, lo_max)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.lit(other) if expr is None else expr.otherwise(other)
