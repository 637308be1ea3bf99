"""The weekly bias report as it stood on every report date of the past.

A stored version of a record never changes which one is kept first, so each kept record belongs to
all reports from the first one after its load.  Counting the records by cell and first report, once,
is therefore enough: running sums give every later week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridbias.operators import metrics
from gridbias.session import materialize

MICROS_A_DAY = 86_400_000_000


def next_sunday(moment: Column) -> Column:
    """First Sunday whose midnight (UTC) lies after a moment."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(MICROS_A_DAY)).cast("int"))
    return F.next_day(day, "SUN")


def last_report(docs: DataFrame) -> dt.date | None:
    """Date of the first report that covers every stored document."""
    return docs.agg(next_sunday(F.max("_ingested_at"))).first()[0]


def weekly_totals(silver: DataFrame, until: dt.date) -> DataFrame:
    """Per cell and report date from its first one to ``until``: all observations so far, and those new since a week ago."""
    added = (silver.where(F.col("grid_cell").isNotNull())
             .groupBy("grid_cell", next_sunday(F.col("_ingested_at")).alias("first_date"))
             .agg(F.count(F.lit(1)).alias("added")))
    weeks = Window.partitionBy("grid_cell").orderBy("first_date")
    next_change = F.date_sub(F.lead("first_date").over(weeks), 7)
    spans = added.select(
        "grid_cell", "first_date", "added",
        F.sum("added").over(weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("total_observations"),
        F.coalesce(next_change, F.lit(until)).alias("last_date"))
    dates = F.posexplode(F.sequence("first_date", "last_date", F.expr("INTERVAL 7 DAYS"))).alias("week", "report_date")
    return spans.select("grid_cell", "total_observations", "added", dates).select(
        "report_date", "grid_cell", "total_observations",
        F.when(F.col("week") == 0, F.col("added")).otherwise(0).cast("bigint").alias("new_observations"))


def weekly_bias_history(silver: DataFrame, docs: DataFrame) -> DataFrame:
    """Score, rank and category of each cell on every report date, with its category of the week before.

    Quartiles, mean and deviation are those of the date.  Weeks in which nothing was loaded have a
    report too, and a cell stays in all reports after its first.
    """
    until = last_report(docs) or dt.date(1970, 1, 4)
    totals = materialize(weekly_totals(silver, until), "weekly_totals")
    count = F.col("total_observations")
    stats = totals.groupBy("report_date").agg(
        F.percentile(count, [0.25, 0.5, 0.75]).alias("quartiles"), F.avg(count).alias("mean"), F.stddev_samp(count).alias("deviation"))
    ranks = metrics.rank_from_histogram(totals, "total_observations", ["report_date"]).select(
        "report_date", "total_observations", F.col("_under").alias("undersampled_rank"))
    week_before = Window.partitionBy("grid_cell").orderBy("report_date")
    quartiles = [F.col("quartiles")[i] for i in range(3)]
    return (totals.join(stats, "report_date").join(ranks, ["report_date", "total_observations"])
            .withColumn("bias_category", metrics.bias_category(count, *quartiles))
            .select("report_date", "grid_cell", "total_observations", "new_observations",
                    metrics.zscore(count, F.col("mean"), F.col("deviation")).alias("sampling_zscore"),
                    "undersampled_rank", "bias_category",
                    F.lag("bias_category").over(week_before).alias("previous_category")))
