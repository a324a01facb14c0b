"""Report-ready datasets: processed documents joined to curated records and a flight summary.

The flight summary is aggregated before anything is joined, so millions of flight rows
become one row per stored period; the documents then receive that summary without a join:
the summary (bounded by the number of stored quarters the period filter can touch) is
attached to every row as one array value through a scalar subquery and expanded with
``explode_outer``, which keeps documents with null statistics when the period has no
flights, exactly like a left join on a true condition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import session as sess
from hangar.functions import text
from hangar.operators import flights as fl
from hangar.plans import common, records, views
from hangar.plans.views import DOCUMENT_COLUMNS, SUMMARY_COLUMNS
from hangar.sources import stage
from hangar.sources import tables as src
from hangar.streaming import documents as flow

PERIOD_YEAR, PERIOD_QUARTER = 2019, "Q1"
PERIOD_START, PERIOD_END = dt.date(2019, 1, 1), dt.date(2019, 4, 1)


def stored_period_table(spark: SparkSession, root: str) -> str:
    """The name of the flight table laid out in its stored year/quarter/month partitions, built once for the files the table has.

    The layout is registered as a catalog table with its partitions recorded, so a query
    that filters on year and quarter lists only those folders instead of the whole table.
    """
    stored = common.stored_name(spark, "flights_by_stored_period", root, ["flights"])
    folder = sess.shared_path(spark, stored)
    table = f"flights_by_stored_period_{common._tag(folder)}"
    name = f"{src.LAKE_DATABASE}.{table}"
    if not spark.catalog.tableExists(name):
        if not sess.path_exists(spark, f"{folder}/_SUCCESS"):
            fl.write_partitioned(src.flights(spark, root), folder)
        src.register_partitioned(spark, src.LAKE_DATABASE, sess.shared_path(spark, "lake.db"),
                                 table, folder, src.FLIGHTS_SCHEMA,
                                 fl.PARTITION_KEYS)
    return name


def stored_period_flights(spark: SparkSession, root: str) -> DataFrame:
    """The flight table in its stored partitions."""
    return spark.table(stored_period_table(spark, root))


def attach_summary(documents: DataFrame, summary: DataFrame) -> DataFrame:
    """Give every document every summary row; a document stays once, with nulls, when the
    summary is empty."""
    rows = summary.select(F.collect_list(F.struct(
        F.col("year").alias("ontime_year"), F.col("quarter").alias("ontime_quarter"),
        "flights_cnt", "avg_arr_delay")).alias("s")).scalar()
    return documents.select("*", F.explode_outer(rows).alias("_s")).select(
        *[c for c in documents.columns], *[F.col(f"_s.{c}").alias(c) for c in SUMMARY_COLUMNS])


def final_report(documents: DataFrame, curated: DataFrame, summary: DataFrame) -> DataFrame:
    """Documents with a report id, left-joined to every curated row of that id, then given
    the period summary. Curated columns must not collide with document or summary columns."""
    docs = documents.where(F.col("report_id").isNotNull()).select(*DOCUMENT_COLUMNS)
    extra = [c for c in curated.columns if c != "report_id"]
    clash = set(extra) & (set(DOCUMENT_COLUMNS) | set(SUMMARY_COLUMNS))
    if clash:
        raise ValueError(f"curated columns collide with report columns: {sorted(clash)}")
    joined = docs.join(curated, "report_id", "left").select(*DOCUMENT_COLUMNS, *extra)
    return attach_summary(joined, summary)


def publish_reports(spark: SparkSession, root: str, tables: flow.DocumentTables, partitions: str | None = None,
                    dates: str | None = None, suffix: str = "") -> list[str]:
    """Publish the report by partition values, by flight dates, or both, as lasting views over ``tables``."""
    curated, flights = views.folder(records.curated_folder(spark, root)), stored_period_table(spark, root)
    return [views.publish_report(spark, f"final_report_{kind}{suffix}", tables, curated, flights, period)
            for kind, period in (("partitioned", partitions), ("date_range", dates)) if period]


def final_report_partitioned(spark: SparkSession, root: str, year: int = PERIOD_YEAR,
                             quarter: str = PERIOD_QUARTER) -> DataFrame:
    """The report for one quarter chosen by partition values, published as a view; only its folders are read."""
    return spark.table(publish_reports(spark, root, common.document_flow(spark, root), partitions=views.partition_period(year, quarter))[0])


def final_report_date_range(spark: SparkSession, root: str, start: dt.date = PERIOD_START,
                            end: dt.date = PERIOD_END) -> DataFrame:
    """The same report with the period as a half-open flight-date range (reads every file), published as a view."""
    return spark.table(publish_reports(spark, root, common.document_flow(spark, root), dates=views.date_period(start, end))[0])


def quarterly_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Flights with a known arrival delay and their mean delay per stored year and quarter."""
    return fl.period_stats(src.flights(spark, root))


def _scan_metrics(df: DataFrame) -> tuple[int, int]:
    """Files and bytes the Parquet scans of an executed DataFrame reported."""
    qe = df._jdf.queryExecution()
    plan = qe.executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.finalPhysicalPlan()
    files = size = 0
    stack = [plan]
    while stack:
        node = stack.pop()
        metrics = node.metrics()
        if metrics.contains("numFiles"):
            files += int(metrics.apply("numFiles").value())
            if metrics.contains("filesSize"):
                size += int(metrics.apply("filesSize").value())
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
        if node.getClass().getSimpleName() in ("ShuffleQueryStageExec", "BroadcastQueryStageExec"):
            stack.append(node.plan())
    return files, size


def pruning_comparison(spark: SparkSession, root: str, year: int = PERIOD_YEAR,
                       quarter: str = PERIOD_QUARTER, start: dt.date = PERIOD_START,
                       end: dt.date = PERIOD_END) -> DataFrame:
    """Scan the stored-period layout by partition filter and by date range; compare.

    Each scan is run as its own aggregate and the files and bytes it read are taken from
    the scan's metrics. The row multisets are compared with ``exceptAll`` both ways.
    """
    table = stored_period_flights(spark, root)
    scans = {"partition": table.where(fl.partition_filter(year, quarter)),
             "date_range": table.where(fl.date_range_filter(start, end))}
    out = []
    for name, df in scans.items():
        agg = fl.known_delay(df).agg(F.count(F.lit(1)).alias("rows"), F.avg("arr_delay").alias("avg"))
        row = agg.collect()[0]
        files, size = _scan_metrics(agg)
        out.append((name, int(row["rows"]), row["avg"], files, size))
    a, b = scans["partition"], scans["date_range"]
    same = a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    return spark.createDataFrame(
        [(n, r, v, f, s, same) for n, r, v, f, s in out],
        "scan string, rows bigint, avg_arr_delay double, files_read bigint, bytes_read bigint, same_rows boolean")


def stage_validation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at every stage of the document flow, for an operator to check a run."""
    listing = src.stage_listing(spark, root)
    known = common.raw_catalog(spark, root).select(F.col("file_name").alias("relative_path"), "last_modified")
    counts = {
        "stage_files": listing.where(F.col("removed_at").isNull()).select("relative_path").distinct().count(),
        "pending_changes": stage.file_versions(listing).join(known, ["relative_path", "last_modified"], "left_anti").count(),
        "raw_catalog": common.raw_catalog(spark, root).count(),
        "processed_catalog": common.processed_catalog(spark, root).count(),
        "quarantined": common.quarantine(spark, root).count(),
        "report_partitioned": final_report_partitioned(spark, root).count(),
        "report_date_range": final_report_date_range(spark, root).count(),
    }
    return spark.createDataFrame(list(counts.items()), "stage string, rows bigint")


def documents_without_curated(spark: SparkSession, root: str) -> DataFrame:
    """Processed documents whose report id matches no curated record, with the likely reason."""
    docs = common.processed_catalog(spark, root).select("file_name", "last_modified", "report_id")
    curated = records.curated_table(spark, root).select("report_id").distinct()
    missing = docs.join(curated, "report_id", "left_anti")
    reason = (F.when(F.col("report_id").isNull(), F.lit("no_report_id"))
              .when(F.col("file_name").contains("/"), F.lit("path_prefix"))
              .when(~F.col("file_name").contains("_"), F.lit("no_underscore"))
              .otherwise(F.lit("unknown_report")))
    return missing.select("file_name", "last_modified", "report_id", reason.alias("reason"))


def reports_missing_documents(spark: SparkSession, root: str) -> DataFrame:
    """Latest master reports that have no processed document."""
    rep = records.latest_reports(spark, root).select("report_id", "version", "status", "severity")
    docs = common.processed_catalog(spark, root).select("report_id").where(F.col("report_id").isNotNull())
    return rep.join(docs, "report_id", "left_anti")


def report_period_documents(spark: SparkSession, root: str, year: int = PERIOD_YEAR,
                            quarter: str = PERIOD_QUARTER) -> DataFrame:
    """Documents of reports filed in one quarter, with that quarter's delay summary at the report's site."""
    ctx = records.report_site_delay_context(spark, root).where(
        (F.col("year") == year) & (F.col("quarter") == quarter))
    docs = common.processed_catalog(spark, root).select("report_id", "file_name", "last_modified", "page_count")
    return ctx.join(docs, "report_id").select(
        "report_id", "file_name", "last_modified", "page_count", "site_code", "flights_cnt", "avg_arr_delay")


def report_document_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per year and quarter of the report date: latest reports, those with at least one
    processed document, and their share, to show where documents are missing."""
    rep = records.latest_reports(spark, root).select(
        "report_id", F.year("reported_at").cast("int").alias("year"),
        text.quarter_label(F.col("reported_at")).alias("quarter"))
    docs = common.processed_catalog(spark, root).where(F.col("report_id").isNotNull()) \
        .select("report_id").distinct().withColumn("has_document", F.lit(1))
    j = rep.join(docs, "report_id", "left")
    return j.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("has_document").alias("with_documents"),
    ).withColumn("share", F.col("with_documents") / F.col("reports"))
