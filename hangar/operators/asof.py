"""As-of join: each report's aircraft's last flight on or before the report date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FLIGHT_COLS = ["fl_date", "crs_dep_time", "origin", "dest", "op_carrier", "op_carrier_fl_num", "arr_delay"]


def last_flight_before(reports: DataFrame, flights: DataFrame) -> DataFrame:
    """Reports (report_id, tail_num, reported_at) with the tail's latest flight on or
    before the report's UTC date.

    Flights of aircraft with reports are first reduced to the best flight per (tail, day) with a partial aggregate,
    so a busy aircraft contributes at most one row per day; reports and those daily rows
    are then merged per tail in date order and each report takes the last flight seen.
    Ties within a day: later scheduled departure, then origin, destination and flight
    number ascending.
    """
    asked = reports.select("tail_num").distinct()
    cand = flights.where(F.col("tail_num").isNotNull() & (F.col("cancelled") != 1)).join(asked, "tail_num", "left_semi")
    daily = cand.groupBy("tail_num", "fl_date").agg(
        F.min_by(F.struct(*FLIGHT_COLS),
                 F.struct(-F.col("crs_dep_time"), "origin", "dest", "op_carrier_fl_num")).alias("f"))
    rep = reports.select("report_id", "tail_num", F.to_date("reported_at").alias("report_date"))
    events = daily.select("tail_num", F.col("fl_date").alias("d"), F.lit(0).alias("k"),
                          F.lit(None).cast("string").alias("report_id"), "f") \
        .unionByName(rep.where(F.col("tail_num").isNotNull()).select(
            "tail_num", F.col("report_date").alias("d"), F.lit(1).alias("k"), "report_id",
            F.lit(None).cast(daily.schema["f"].dataType).alias("f")))
    w = Window.partitionBy("tail_num").orderBy("d", "k").rowsBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("last", F.last("f", ignorenulls=True).over(w)) \
        .where(F.col("k") == 1).select("report_id", "last")
    out = rep.join(matched, "report_id", "left")
    return out.select(
        "report_id", "tail_num",
        *[F.col(f"last.{c}").alias(c) for c in FLIGHT_COLS],
        F.datediff("report_date", F.col("last.fl_date")).cast("int").alias("days_before"),
    ).select("report_id", "tail_num", "fl_date", "crs_dep_time", "origin", "dest", "op_carrier",
             "op_carrier_fl_num", "arr_delay", "days_before")
