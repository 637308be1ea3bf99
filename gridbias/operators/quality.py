"""Declarative data-quality checks and the suite run after every refresh.

Each check returns its offending rows or values, so an empty result means it passes; the
suite turns every check into one summary row.  Not-null checks of one table share a single
scan; uniqueness is a grouped count; relationships are anti-joins against the (small)
dimension keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbias.schemas import CATEGORIES, CONTINENTS


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring in more than one row."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column, the rows where it is NULL (one scan for all columns)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_rows"))
        for i, c in enumerate(cols)])).alias("r")).select("r.*")


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str,
                       name: str | None = None) -> DataFrame:
    """Non-NULL child keys with no equal parent key, with the child rows holding each.

    Child rows are counted by key before the join, so a hot key is one row there.
    """
    keys = parent.select(F.col(field).alias("key"))
    counted = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(keys, "key", "left_anti").select(F.lit(name or col).alias("relationship"), "key", "rows")


def check_accepted_values(df: DataFrame, col: str, values: list[str],
                          name: str | None = None) -> DataFrame:
    """Non-NULL values outside ``values``, with the rows holding each."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
    return (bad.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name or col).alias("column_name"), "value", "rows"))


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # unique, not_null, relationships, accepted_values
    parent: str | None = None
    parent_field: str | None = None
    values: tuple = ()


def _suite() -> list[Check]:
    checks: list[Check] = []

    def add(table, unique=(), not_null=(), rel=(), accepted=()):
        for c in unique:
            checks.append(Check(table, c, "unique"))
        for c in not_null:
            checks.append(Check(table, c, "not_null"))
        for c, parent, field in rel:
            checks.append(Check(table, c, "relationships", parent, field))
        for c, values in accepted:
            checks.append(Check(table, c, "accepted_values", values=tuple(values)))

    add("silver_occurrences", unique=["occurrenceKey"],
        not_null=["occurrenceKey", "species", "decimalLatitude", "decimalLongitude", "grid_cell", "year"])
    add("stg_occurrences", unique=["occurrence_id"],
        not_null=["occurrence_id", "species", "latitude", "longitude", "grid_cell", "year"])
    add("dim_species", unique=["species_key", "species"], not_null=["species_key", "species"])
    add("dim_geography", unique=["geo_key", "grid_cell"],
        not_null=["geo_key", "grid_cell", "continent"], accepted=[("continent", CONTINENTS)])
    add("dim_date", unique=["date_key"], not_null=["date_key"])
    add("fact_observations", unique=["occurrence_id"],
        not_null=["occurrence_id", "species_key", "geo_key", "date_key"],
        rel=[("species_key", "dim_species", "species_key"), ("geo_key", "dim_geography", "geo_key"),
             ("date_key", "dim_date", "date_key")])
    add("bias_metrics", unique=["geo_key"], not_null=["geo_key"],
        accepted=[("bias_category", CATEGORIES)])
    return checks


SUITE = _suite()


def quality_report(tables: dict[str, DataFrame], suite: list[Check] = SUITE) -> DataFrame:
    """One row per check: table, column, check, failures and whether it passed.

    Failures are offending values for uniqueness and offending rows for the others.  The
    per-check results are tiny, so they are gathered into one small frame.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[str]] = {}
    for c in suite:
        if c.kind == "not_null":
            by_table.setdefault(c.table, []).append(c.column)
    for table, cols in by_table.items():
        parts.append(check_not_null(tables[table], cols).select(
            F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("check_name"),
            F.col("null_rows").alias("failures")))
    for c in suite:
        df = tables[c.table]
        if c.kind == "unique":
            failures = check_unique(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
        elif c.kind == "relationships":
            failures = check_relationship(df, c.column, tables[c.parent], c.parent_field).agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("failures"))
        elif c.kind == "accepted_values":
            failures = check_accepted_values(df, c.column, list(c.values)).agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("failures"))
        else:
            continue
        parts.append(failures.select(F.lit(c.table).alias("table_name"),
                                     F.lit(c.column).alias("column_name"),
                                     F.lit(c.kind).alias("check_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "check_name",
                      F.col("failures").cast("bigint").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


class QualityCheckFailed(RuntimeError):
    """Raised when a refresh finishes with failing checks."""


def failing(report: DataFrame) -> int:
    return report.where(~F.col("passed")).count()
