"""What an aircraft's past tells: damage that came back, and monthly features to predict damage from.

A placeholder tail number may stand for a large share of all rows. Nothing here puts one aircraft's rows
into one task: they are counted per day or month first, and only those counts meet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.operators.flights import flights_dedup

#: Days of flying before a month that describe an aircraft.
FLYING_DAYS = 90


def recurring_damage(zones: DataFrame, repairs: DataFrame) -> DataFrame:
    """Reports on a zone of an aircraft that was reported before, with the report before it.

    ``zones`` has report_id, tail_num, zone and reported_at; repeated rows count once and rows that lack an
    aircraft, a zone or a time not at all. ``repairs`` (report_id, txn_ts) are counted if booked on the
    previous report between the two. Reports of the same instant don't precede each other; of several
    previous ones at one instant, the largest id is named.
    """
    place = ["tail_num", "zone"]
    known = zones.select("report_id", *place, "reported_at").dropna().distinct().withColumn("day", F.to_date("reported_at"))
    latest = F.max(F.struct("reported_at", "report_id"))
    that_day = Window.partitionBy(*place, "day").orderBy(F.unix_micros("reported_at")).rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = known.groupBy(*place, "day").agg(F.count("*").alias("n"), latest.alias("last")).select(
        *place, "day", F.sum("n").over(days_before).alias("n_before"), F.max("last").over(days_before).alias("last_before"))
    again = known.withColumns({"n": F.count("*").over(that_day), "last": latest.over(that_day)}).join(days, [*place, "day"]).select(
        "report_id", *place, "reported_at", F.coalesce("last", "last_before").alias("previous"),
        (1 + F.col("n") + F.coalesce("n_before", F.lit(0))).alias("occurrence")).where("previous IS NOT NULL").select(
        "report_id", "zone", "tail_num", "reported_at", F.col("previous.report_id").alias("previous_id"),
        F.col("previous.reported_at").alias("previous_at"), "occurrence")
    booked = repairs.groupBy(F.col("report_id").alias("previous_id"), "txn_ts").agg(F.count("*").alias("n"))
    between = again.join(booked, "previous_id").where("txn_ts BETWEEN previous_at AND reported_at").groupBy(
        "report_id", "zone").agg(F.sum("n").alias("repairs"))
    days_between = F.floor((F.unix_micros("reported_at") - F.unix_micros("previous_at")) / F.lit(86_400_000_000)).cast("int")
    return again.join(between, ["report_id", "zone"], "left").select(
        "report_id", "zone", "tail_num", "reported_at", "previous_id", "previous_at", days_between.alias("days_between"),
        "occurrence", F.coalesce("repairs", F.lit(0)).cast("bigint").alias("repairs"))


def risk_features(flights: DataFrame, reports: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per aircraft and month from ``first`` to ``last`` (first days of months) with anything known before it.

    Flying is that of the ``FLYING_DAYS`` days before the month, damage that of all time before it; only
    ``damaged`` tells of the month itself. ``reports`` has tail_num and reported_at. Repeated flights count
    once; one whose cancellation is unknown counts as flown.
    """
    def months(start, end):
        start, end = F.greatest(start, F.lit(first)), F.least(end, F.lit(last))
        return F.explode(F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))).alias("month_start")

    def next_month(day):
        return F.trunc(F.add_months(day, 1), "month")

    flown = F.coalesce(F.col("cancelled") != 1, F.lit(True))
    known = flights.where("tail_num IS NOT NULL AND fl_date IS NOT NULL")
    flying = flights_dedup(known, flights.count()).groupBy("tail_num", "fl_date", "origin").agg(
        F.count_if(flown).alias("flown"), F.count_if(~flown).alias("cancelled"), F.count_if(F.col("arr_delay") >= 15).alias("late"),
        F.sum("arr_delay").alias("delay"), F.count("arr_delay").alias("timed"))
    damage = reports.select("tail_num", F.to_date("reported_at").alias("day")).dropna().groupBy(
        "tail_num", F.trunc("day", "month").alias("month")).agg(F.count("*").alias("reports"), F.max("day").alias("last_report"))
    first_known = flying.select("tail_num", F.col("fl_date").alias("day")).unionAll(damage.select("tail_num", "month")) \
        .groupBy("tail_num").agg(F.min("day").alias("day"))
    parts = [
        first_known.select("tail_num", months(next_month("day"), F.lit(last)), F.lit(True).alias("known")),
        flying.select("tail_num", months(next_month("fl_date"), F.trunc(F.date_add("fl_date", FLYING_DAYS), "month")),
                      F.when(F.col("flown") > 0, F.col("origin")).alias("origin"), "flown", "cancelled", "late", "delay", "timed"),
        damage.select("tail_num", months(next_month("month"), F.lit(last)), "reports", "last_report"),
        damage.select("tail_num", F.col("month").alias("month_start"), F.lit(True).alias("damaged")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)

    def total(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)

    return rows.groupBy("tail_num", "month_start").agg(
        F.max("known").alias("known"), total("flown"), total("cancelled"), total("late"),
        F.try_divide(F.sum("delay"), F.sum("timed")).alias("avg_arr_delay"), F.count_distinct("origin").alias("airports"),
        total("reports"), F.date_diff("month_start", F.max("last_report")).alias("days_since_report"),
        F.coalesce(F.max("damaged"), F.lit(False)).alias("damaged")).where("known").drop("known")
