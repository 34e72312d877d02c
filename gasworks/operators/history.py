"""What was known about each series at past dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("dataset", "series_id", "region")


def friday_from(day: Column) -> Column:
    """The first Friday on or after a date."""
    return F.next_day(F.date_sub(day, 1), "FRI")


def point_in_time(rows: DataFrame) -> DataFrame:
    """Each series' latest figure on every Friday, from what had been ingested by the end of that day.

    A series only changes when a run brings its greatest period so far, new or
    revised. Each such figure is known until the next one replaces it, and
    that span is expanded to its Fridays. So a series is sorted by run, with
    one row per run, and observations never meet dates that don't concern them.
    Without rows there is nothing; a null region is a series of its own.
    """
    bounds = rows.agg(F.max(F.to_date("ingested_at")).alias("_end"))
    runs = (rows.groupBy(*SERIES, "ingested_at").agg(F.max(F.struct("period", "value")).alias("_top")))
    by_run = Window.partitionBy(*SERIES).orderBy("ingested_at")
    news = runs.withColumn("_before", F.max("_top.period").over(by_run.rowsBetween(Window.unboundedPreceding, -1)))
    news = news.filter(F.col("_before").isNull() | (F.col("_top.period") >= F.col("_before")))
    first = news.withColumn("_from", friday_from(F.to_date("ingested_at")))
    spans = first.withColumn("_next", F.lead("_from").over(by_run)).crossJoin(F.broadcast(bounds))
    until = F.coalesce(F.date_sub("_next", 7), F.date_sub(friday_from(F.date_add("_end", 1)), 7))
    spans = spans.withColumn("_until", until).filter(F.col("_from") <= F.col("_until"))
    return spans.select(F.explode(F.sequence("_from", "_until", F.expr("INTERVAL 7 DAYS"))).alias("friday"), *SERIES,
                        F.col("_top.period").alias("period"), F.col("_top.value").alias("value"),
                        F.col("ingested_at").alias("known_at"))
