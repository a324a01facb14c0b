"""Lasting report views in the modeled layer.

A view is defined once, over the folders and tables that the document flow keeps adding to. Spark lists
their files whenever the view is read, so every session sees current data without publishing again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import session as sess
from hangar.operators import curation as cur
from hangar.sources import tables as src
from hangar.streaming import documents as flow

MODELED_DATABASE = "hangar_modeled"
DOCUMENT_COLUMNS = ["report_id", "file_name", "file_url", "file_size", "last_modified",
                    "page_count", "char_count", "pdf_metadata", "pdf_body"]
SUMMARY_COLUMNS = ["ontime_year", "ontime_quarter", "flights_cnt", "avg_arr_delay"]


def folder(path: str) -> str:
    """A folder of Parquet files as a table in SQL."""
    return f"parquet.`{path}`"


def partition_period(year: int, quarter: str) -> str:
    """A quarter as a condition on the stored partitions."""
    return f"year = {int(year)} AND quarter = '{quarter}'"


def date_period(start: dt.date, end: dt.date) -> str:
    """A half-open period as a condition on flight dates."""
    return f"fl_date >= DATE'{start}' AND fl_date < DATE'{end}'"


def publish_report(spark: SparkSession, name: str, tables: flow.DocumentTables, curated: str, flights: str, period: str) -> str:
    """Define the report of all processed documents as the view ``name`` and return its full name.

    Each document is joined to the curated rows of its report id and given the delay summary of the
    flights that meet the condition ``period``; without such flights the summary is null. ``curated``
    and ``flights`` are tables in SQL.
    """
    if not sess.path_exists(spark, tables.processed_catalog):
        spark.createDataFrame([], flow.PROCESSED_DDL).write.parquet(f"{tables.processed_catalog}/batch_id=-1")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {MODELED_DATABASE} LOCATION '{sess.shared_path(spark, 'modeled.db')}'")
    columns = [f"d.{c}" for c in DOCUMENT_COLUMNS] + [f"c.{c}" for c in cur.CURATED_COLUMNS if c != "report_id"]
    view = f"{MODELED_DATABASE}.{name}"
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        WITH summary AS (
            SELECT CAST(year AS INT) AS ontime_year, CAST(quarter AS STRING) AS ontime_quarter,
                   count(*) AS flights_cnt, avg(arr_delay) AS avg_arr_delay
            FROM {flights}
            WHERE arr_delay IS NOT NULL AND {period}
            GROUP BY 1, 2)
        SELECT {', '.join(columns)},
               inline_outer((SELECT collect_list(struct({', '.join(SUMMARY_COLUMNS)})) FROM summary)) AS ({', '.join(SUMMARY_COLUMNS)})
        FROM {folder(tables.processed_catalog)} d
        LEFT JOIN {curated} c ON c.report_id = d.report_id
        WHERE d.report_id IS NOT NULL""")
    return view


def report_facts(session: SparkSession, view: str) -> DataFrame:
    """One row about a published report: its rows, distinct documents, and flights in the first quarter of 2019."""
    quarter = (F.col("ontime_year") == 2019) & (F.col("ontime_quarter") == "Q1")
    return session.table(view).agg(
        F.count("*").alias("rows"), F.count_distinct("file_name", "last_modified").alias("documents"),
        F.max(F.when(quarter, F.col("flights_cnt"))).alias("flights_cnt"))


def add_flights(flights: DataFrame, path: str) -> None:
    """Append flights to a folder stored by year, quarter and month."""
    keys = ["year", "quarter", "month"]
    flights.select(*src.FLIGHTS_SCHEMA.fieldNames()).hint("rebalance", *keys).write.mode("append").partitionBy(*keys).parquet(path)
