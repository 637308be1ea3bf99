"""Publishing the layers into catalog namespaces, and the weekly full refresh.

Every layer is written as a table (staging as a view over silver) in its own namespace:
bronze, silver, staging, marts and metrics.  Later layers read the published tables, so
each stage is computed once and the planner sees real table sizes when it chooses joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbias.functions.geo import load_boxes
from gridbias.operators import clean, metrics, quality, warehouse

LAYERS = ["bronze", "silver", "staging", "marts", "metrics"]

# (layer, object name, kind), in order of work.
OBJECTS = [
    ("bronze", "bronze_occurrences", "table"),
    ("silver", "silver_occurrences", "table"),
    ("staging", "stg_occurrences", "view"),
    ("marts", "dim_species", "table"),
    ("marts", "dim_geography", "table"),
    ("marts", "dim_date", "table"),
    ("marts", "fact_observations", "table"),
    ("metrics", "bias_metrics", "table"),
    ("metrics", "monthly_distribution", "table"),
]


class Catalog:
    """Names and locations of the published namespaces."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.fmt = fmt

    def db(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, obj: str) -> str:
        return f"{self.db(layer)}.{obj}"

    def create_namespaces(self) -> None:
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db(layer)} "
                           f"LOCATION '{self.root}/{self.db(layer)}.db'")

    def overwrite(self, df: DataFrame, layer: str, obj: str) -> DataFrame:
        """Replace data and schema of a table, then return the table as written."""
        name = self.name(layer, obj)
        (df.write.format(self.fmt).mode("overwrite").option("overwriteSchema", "true")
         .saveAsTable(name))
        return self.spark.table(name)

    def publish_view(self, layer: str, obj: str, sql_text: str) -> DataFrame:
        name = self.name(layer, obj)
        if self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType != "VIEW":
            raise RuntimeError(f"{name} exists as a table; refusing to replace it with a view")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql_text}")
        return self.spark.table(name)

    def table(self, layer: str, obj: str) -> DataFrame:
        return self.spark.table(self.name(layer, obj))


def publish_all(cat: Catalog, docs: DataFrame, boxes: DataFrame) -> dict[str, DataFrame]:
    """Write every layer, each built from the previously published one."""
    cat.create_namespaces()
    box_list = load_boxes(boxes)
    out: dict[str, DataFrame] = {}
    out["bronze_occurrences"] = cat.overwrite(clean.raw_to_bronze(docs), "bronze", "bronze_occurrences")
    out["silver_occurrences"] = cat.overwrite(
        clean.bronze_to_silver(out["bronze_occurrences"]), "silver", "silver_occurrences")
    stg = cat.publish_view("staging", "stg_occurrences",
                           clean.staging_view_sql(cat.name("silver", "silver_occurrences")))
    out["stg_occurrences"] = stg
    out["dim_species"] = cat.overwrite(warehouse.dim_species(stg), "marts", "dim_species")
    out["dim_geography"] = cat.overwrite(warehouse.dim_geography(stg, box_list), "marts", "dim_geography")
    out["dim_date"] = cat.overwrite(warehouse.dim_date(stg), "marts", "dim_date")
    out["fact_observations"] = cat.overwrite(warehouse.fact_observations(stg), "marts", "fact_observations")
    cells = metrics.cell_table(out["fact_observations"], out["dim_geography"])
    out["bias_metrics"] = cat.overwrite(metrics.bias_metrics(cells), "metrics", "bias_metrics")
    out["monthly_distribution"] = cat.overwrite(
        metrics.monthly_distribution(out["fact_observations"], out["dim_geography"]),
        "metrics", "monthly_distribution")
    return out


def _counts(spark: SparkSession, frames: dict[str, DataFrame]) -> list[int]:
    """Row counts of all published objects in one job."""
    parts = [frames[obj].agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
             for i, (_, obj, _) in enumerate(OBJECTS)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    got = {r.i: r.n for r in union.collect()}
    return [int(got[i]) for i in range(len(OBJECTS))]


def publish_layers(cat: Catalog, docs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Publish every layer; one row per object with its kind and row count."""
    frames = publish_all(cat, docs, boxes)
    counts = _counts(cat.spark, frames)
    rows = [(layer, obj, kind, n) for (layer, obj, kind), n in zip(OBJECTS, counts)]
    return cat.spark.createDataFrame(rows, "layer string, name string, kind string, rows bigint")


def run_quality(frames: dict[str, DataFrame]) -> DataFrame:
    tables = {name: frames[name] for name in frames}
    return quality.quality_report(tables)


def weekly_refresh(cat: Catalog, docs: DataFrame, boxes: DataFrame, minimum: int = 90_000,
                   on_low: str = "abort", fail_on_check: bool = True) -> DataFrame:
    """Volume gate, all layers, then the quality suite; one row per stage.

    A failed gate with ``on_low='abort'`` returns only the raw row and writes nothing.  After
    the writes the 37 checks run; any failure raises ``QualityCheckFailed`` (the tables stay
    published, as a completed refresh leaves them).
    """
    if on_low not in ("abort", "continue"):
        raise ValueError("on_low must be 'abort' or 'continue'")
    gate = clean.volume_gate(docs, minimum).first()
    rows = [("raw", int(gate.raw_count))]
    schema = "stage string, rows bigint"
    if not gate.passed and on_low == "abort":
        return cat.spark.createDataFrame(rows, schema)
    frames = publish_all(cat, docs, boxes)
    counts = _counts(cat.spark, frames)
    rows += [(obj, n) for (_, obj, _), n in zip(OBJECTS, counts)]
    report = run_quality(frames)
    failed = quality.failing(report)
    rows.append(("quality", failed))
    if failed and fail_on_check:
        raise quality.QualityCheckFailed(f"{failed} quality checks failed")
    return cat.spark.createDataFrame(rows, schema)
