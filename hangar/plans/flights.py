"""Jobs over the on-time flight table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import session as sess
from hangar.operators import flights as fl
from hangar.operators import models
from hangar.sources import tables as src


def flights_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Write flights in year/quarter/month folders derived from the flight date; report the
    rows per written partition, read back from the written table."""
    path = f"{sess.new_workspace(spark, 'flights-layout')}/flights"
    fl.write_partitioned(fl.with_period(src.flights(spark, root)), path)
    written = fl.read_partitioned(spark, path)
    return written.groupBy("year", "quarter", "month").agg(F.count(F.lit(1)).alias("rows"))


def airport_quarter_delays(spark: SparkSession, root: str) -> DataFrame:
    """Flights with a known arrival delay, late flights and mean delay per origin airport and stored quarter."""
    return fl.airport_quarter_delays(src.flights(spark, root), src.locations(spark, root))


def airport_turn_delays(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay that aircraft pass on to their next departure, and that the stop absorbs, per airport."""
    return fl.turn_delays(src.flights(spark, root), src.locations(spark, root))


def carrier_ontime_rate(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled, cancelled, diverted and arrived flights and the on-time share per carrier and quarter of flight date."""
    return fl.carrier_ontime_rate(src.flights(spark, root))


def route_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Volume, mean delays, worst arrival delay and distance per directed route."""
    return fl.route_delay_stats(src.flights(spark, root))


def monthly_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean arrival delay per month of flight date and its change from the previous month."""
    return fl.monthly_delay_trend(src.flights(spark, root))


def delay_cause_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Late-arrival minutes and their share by cause per carrier and year."""
    return fl.delay_cause_breakdown(src.flights(spark, root))


def cancellation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled flights by cancellation code, and diverted flights, per origin and month."""
    return fl.cancellation_summary(src.flights(spark, root))


def partition_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Flight rows stored in a year/quarter/month partition that disagrees with their flight date."""
    return fl.partition_mismatch_audit(src.flights(spark, root))


def flights_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The flight table with exact repeated rows removed."""
    return fl.flights_dedup(src.flights(spark, root))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per stored quarter."""
    return fl.delay_quantiles(src.flights(spark, root))


def approx_distinct_tails(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct aircraft per origin airport and year, with exact row counts."""
    return fl.distinct_tails(src.flights(spark, root))


def approx_top_routes(spark: SparkSession, root: str) -> DataFrame:
    """The 20 busiest directed routes per year."""
    return fl.top_routes(src.flights(spark, root))


def arrival_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and evaluate the arrival delay model; saves the model and the test predictions."""
    return models.arrival_delay_model(src.flights(spark, root), sess.new_workspace(spark, "delay-model"))


def _add_flights(summary: str, fact: str, rows: DataFrame) -> None:
    """Add flights to the stored ones and renew the summary of their periods alone.

    Both tables have a folder per year and quarter, so the refresh opens only those of the added rows and
    leaves the other periods' files as they are. The periods of one delivery are few: they are listed here.
    """
    spark, periods = rows.sparkSession, ["year", "quarter"]
    rows.hint("rebalance", *periods).write.mode("append").partitionBy(*periods).parquet(fact)
    touched = [(r.year, r.quarter) for r in rows.select(*periods).distinct().collect()]
    if not touched:
        return
    stored = fl.read_partitioned(spark, fact).where(reduce(or_, (fl.partition_filter(*period) for period in touched)))
    fl.period_stats(stored).hint("rebalance", *periods).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(*periods).parquet(summary)


def summary_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep the quarterly summary as a table and refresh only the quarters whose flights changed.

    The flights stored in 2018 and 2019 come first; then those of 2020 arrive, and those of 2019 Q4 once more.
    """
    ws = sess.new_workspace(spark, "summary-refresh")
    flights = src.flights(spark, root)
    for rows in (flights.where("year IN (2018, 2019)"), flights.where("year = 2020 OR (year = 2019 AND quarter = 'Q4')")):
        _add_flights(f"{ws}/quarterly_summary", f"{ws}/flights", rows)
    if not sess.path_exists(spark, f"{ws}/quarterly_summary"):
        return fl.period_stats(flights.limit(0))
    return spark.read.schema("flights_cnt bigint, avg_arr_delay double, year int, quarter string").parquet(
        f"{ws}/quarterly_summary").select("year", "quarter", "flights_cnt", "avg_arr_delay")
