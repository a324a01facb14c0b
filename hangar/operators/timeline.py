"""Lookups along one timeline that all rows share, where no key splits the work.

Instants are compared within their day, and days by one row each, so no task holds more than a day's
distinct instants or the calendar's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _along(instants: DataFrame, events: DataFrame, value: str) -> DataFrame:
    """(at, day, asked, event): the distinct asked instants and the events, on one timeline."""
    asked = instants.select("at").where("at IS NOT NULL").distinct().select("at", F.lit(True).alias("asked"))
    rows = asked.unionByName(events.select("at", F.struct("at", value).alias("event")), allowMissingColumns=True)
    return rows.withColumn("day", F.to_date("at"))


def first_from(instants: DataFrame, events: DataFrame, value: str) -> DataFrame:
    """(at, value) for each distinct instant: the value of the first event at or after it.

    Of events at one instant the smallest value counts. Instants that no event follows have no row.
    """
    rows = _along(instants, events, value)
    later = Window.partitionBy("day").orderBy(F.desc("at"))
    days_after = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("day").agg(F.min("event").alias("first")).select("day", F.min("first").over(days_after).alias("next"))
    found = rows.withColumn("event", F.min("event").over(later)).where("asked").join(days, "day")
    return found.select("at", F.coalesce("event", "next")[value].alias(value)).dropna()


def count_before(instants: DataFrame, events: DataFrame) -> DataFrame:
    """(at, n) for each distinct instant: how many events lie before it."""
    rows = _along(instants, events.withColumn("one", F.lit(1)), "one")
    earlier = Window.partitionBy("day").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("day").agg(F.count("event").alias("n")).select("day", F.sum("n").over(days_before).alias("before"))
    found = rows.withColumn("n", F.count("event").over(earlier)).where("asked").join(days, "day")
    return found.select("at", (F.col("n") + F.coalesce("before", F.lit(0))).alias("n"))
