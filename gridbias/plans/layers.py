"""Lazy construction of every layer from the input tables of one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridbias.functions.geo import load_boxes
from gridbias.operators import clean, metrics, warehouse
from gridbias.session import materialize
from gridbias.sources import tables


class Layers:
    """Bronze, silver, staging, marts and the cell table, built on demand.

    DataFrames are lazy, so asking for a layer only adds to the plan; only the cell table is
    written out (once), because every metric reads it several times.  With ``persist_silver``,
    silver and the dimensions are written as well: silver with ``columns`` alone, if given, and the
    dimensions so that the planner knows how small they are when the fact is joined to them.
    """

    def __init__(self, spark: SparkSession, base_dir: str, grid_size: int = 5,
                 persist_silver: bool = False, columns: list[str] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.grid_size = grid_size
        self.persist_silver = persist_silver
        self.columns = columns

    @cached_property
    def docs(self) -> DataFrame:
        return tables.read_docs(self.spark, self.base_dir)

    @cached_property
    def boxes(self) -> list[tuple]:
        return load_boxes(tables.read_boxes(self.spark, self.base_dir))

    @cached_property
    def bronze(self) -> DataFrame:
        return clean.raw_to_bronze(self.docs)

    @cached_property
    def silver(self) -> DataFrame:
        """Silver; written once when several consumers read it in one job."""
        silver = clean.bronze_to_silver(self.bronze, size=self.grid_size)
        if self.columns:
            silver = silver.select(*self.columns)
        return self._stored(silver, "silver")

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.persist_silver else df

    @cached_property
    def staging(self) -> DataFrame:
        return clean.build_staging(self.silver)

    @cached_property
    def dim_species(self) -> DataFrame:
        return self._stored(warehouse.dim_species(self.staging), "dim_species")

    @cached_property
    def dim_geography(self) -> DataFrame:
        return self._stored(warehouse.dim_geography(self.staging, self.boxes), "dim_geography")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._stored(warehouse.dim_date(self.staging), "dim_date")

    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.fact_observations(self.staging)

    @cached_property
    def cells(self) -> DataFrame:
        return metrics.cell_table(self.fact, self.dim_geography)

    @cached_property
    def bias_metrics(self) -> DataFrame:
        return metrics.bias_metrics(self.cells)

    @cached_property
    def monthly(self) -> DataFrame:
        return metrics.monthly_distribution(self.fact, self.dim_geography)
