"""Find the polygon that holds a position, through an index of grid cells.

A cell that no border crosses lies wholly inside or outside a polygon, which is decided once.  Only
positions in cells that a border crosses are tested, and only against the edges at their latitude.
Polygons may be of any simple shape, and there may be any number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbias.session import materialize

#: Degrees by which an edge reaches into the cells beside it, so that rounding loses no cell.
MARGIN = 1e-6


def contains(lat: Column, lon: Column, edges: Column) -> Column:
    """Whether a position lies inside the ring of some edges, or on one of them.

    All edges at the position's latitude must be among them.  A line from the position to the west
    crosses the ring an odd number of times if it starts inside.
    """
    def on(e: Column) -> Column:
        beside = (e.lat2 - e.lat1) * (lon - e.lon1) - (e.lon2 - e.lon1) * (lat - e.lat1)
        return ((beside == 0) & lat.between(F.least(e.lat1, e.lat2), F.greatest(e.lat1, e.lat2))
                & lon.between(F.least(e.lon1, e.lon2), F.greatest(e.lon1, e.lon2)))

    def crossed(e: Column) -> Column:
        spans = (e.lat1 > lat) != (e.lat2 > lat)
        return F.when(spans, lon > (e.lon2 - e.lon1) * (lat - e.lat1) / (e.lat2 - e.lat1) + e.lon1).otherwise(False)

    return F.exists(edges, on) | (F.size(F.filter(edges, crossed)) % 2 == 1)


def _span(low: Column, high: Column, size: float) -> Column:
    return F.explode(F.sequence(F.floor((low - MARGIN) / size), F.floor((high + MARGIN) / size)))


def polygon_index(polygons: DataFrame, size: float = 5.0) -> DataFrame:
    """One row per grid cell that a polygon touches: ``row, column, candidates``.

    ``polygons`` has ``place`` (the order in which they are tried), ``name`` and ``corners``, an
    array of ``struct<lat, lon>``; the last corner joins the first.  Candidates come in order and
    hold the edges to test, or none if the polygon covers the whole cell.
    """
    corner = F.col("corners")
    edge = F.transform(corner, lambda c, i: F.struct(
        c.lat.alias("lat1"), c.lon.alias("lon1"), F.get(corner, (i + 1) % F.size(corner)).lat.alias("lat2"),
        F.get(corner, (i + 1) % F.size(corner)).lon.alias("lon2")))
    edges = polygons.select("place", "name", F.explode(edge).alias("edge")).select(
        "place", "name", "edge", _span(F.least("edge.lat1", "edge.lat2"), F.greatest("edge.lat1", "edge.lat2"), size).alias("row"))
    edges = materialize(edges, "polygon_edges")

    def lon_at(lat: Column) -> Column:
        """Where the edge is at the border of its row, or its own end if that comes first."""
        inside = F.greatest(F.least("edge.lat1", "edge.lat2"), F.least(F.greatest("edge.lat1", "edge.lat2"), lat))
        slope = (F.col("edge.lon2") - F.col("edge.lon1")) / (F.col("edge.lat2") - F.col("edge.lat1"))
        return F.col("edge.lon1") + (inside - F.col("edge.lat1")) * slope

    flat = F.col("edge.lat1") == F.col("edge.lat2")
    ends = [F.when(flat, F.col(f"edge.lon{n}")).otherwise(lon_at((F.col("row") + n - 1) * size + (2 * n - 3) * MARGIN)) for n in (1, 2)]
    border = edges.withColumns({"a": ends[0], "b": ends[1]}).select(
        "place", "row", _span(F.least("a", "b"), F.greatest("a", "b"), size).alias("column")).distinct().withColumn("crossed", F.lit(True))

    rows = edges.groupBy("place", "name", "row").agg(
        F.collect_list("edge").alias("edges"), F.min(F.least("edge.lon1", "edge.lon2")).alias("west"),
        F.max(F.greatest("edge.lon1", "edge.lon2")).alias("east"))
    cells = rows.select("place", "name", "row", "edges", _span(F.col("west"), F.col("east"), size).alias("column")) \
        .join(border, ["place", "row", "column"], "left")
    middle = [(F.col(c) + 0.5) * size for c in ("row", "column")]
    found = cells.where(F.col("crossed") | contains(*middle, F.col("edges"))) \
        .select("row", "column", F.struct("place", "name", F.when(F.col("crossed"), F.col("edges")).alias("edges")).alias("candidate"))
    return found.groupBy("row", "column").agg(F.array_sort(F.collect_list("candidate")).alias("candidates"))


def locate(points: DataFrame, polygons: DataFrame, lat: str, lon: str, name: str, other: str = "Other", size: float = 5.0) -> DataFrame:
    """Add ``name``: that of the first polygon that holds the position, borders included, else ``other``."""
    index = materialize(polygon_index(polygons, size), "polygon_index")
    index = index.select(F.col("row").alias("_row"), F.col("column").alias("_column"), F.col("candidates").alias("_candidates"))

    def cell(c: str) -> Column:
        return F.when(F.abs(c) < 1e9, F.floor(F.col(c) / size))

    holds = F.filter("_candidates", lambda c: c.edges.isNull() | contains(F.col(lat), F.col(lon), c.edges))
    return (points.join(index, (cell(lat) == F.col("_row")) & (cell(lon) == F.col("_column")), "left")
            .withColumn(name, F.coalesce(F.get(holds, F.lit(0))["name"], F.lit(other))).drop("_row", "_column", "_candidates"))
