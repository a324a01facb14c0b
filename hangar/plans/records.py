"""Jobs over the nested JSON master and transaction feeds, media links and locations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import session as sess
from hangar.functions import text
from hangar.operators import asof, geo, history, models, refresh
from hangar.operators import curation as cur
from hangar.operators import flights as fl
from hangar.plans import common
from hangar.sources import stage as stage_ops
from hangar.sources import tables as src
from hangar.streaming import merge
from hangar.streaming import records as rec_streams

FIRST_MONTH, LAST_MONTH = dt.date(2018, 2, 1), dt.date(2020, 12, 1)
LATER_RECORDS = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)


def _parsed_master(spark: SparkSession, root: str) -> DataFrame:
    return cur.parse_master(src.master_json(spark, root))


def master_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed master lines, stored until the feed's files change."""
    return common.materialized(spark, "master_records", root, ["damage_report_json"],
                               lambda: cur.master_records(_parsed_master(spark, root)))


def latest_reports(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every report, stored until the feed's files change."""
    return common.materialized(spark, "latest_reports", root, ["damage_report_json"],
                               lambda: cur.latest_versions(master_records(spark, root)))


def _store(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def report_json_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Master JSON lines read by an explicit schema into a typed table, one row per valid line;
    lines that are not JSON objects are written to a quarantine table beside it."""
    ws = sess.new_workspace(spark, "master-ingest")
    feed = src.master_json(spark, root)
    bad = cur.quarantine_lines(feed, feed.limit(0)).where(F.col("feed") == "master")
    _store(spark, f"{ws}/master_quarantine", bad)
    return _store(spark, f"{ws}/master_records", cur.master_records(cur.parse_master(feed)))


def txn_json_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Transactions read by an explicit schema, one row per transaction id; lines that are not
    JSON objects are written to a quarantine table beside it."""
    ws = sess.new_workspace(spark, "txn-ingest")
    feed = src.txn_json(spark, root)
    bad = cur.quarantine_lines(feed.limit(0), feed).where(F.col("feed") == "transaction")
    _store(spark, f"{ws}/txn_quarantine", bad)
    return _store(spark, f"{ws}/transactions", cur.txn_records(cur.parse_txn(feed)))


def json_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines of either feed that are not JSON objects."""
    return cur.quarantine_lines(src.master_json(spark, root), src.txn_json(spark, root))


def report_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Merge master lines into a table keyed by report id, keeping the newest version.

    The lines are merged as one batch into a keyed master table (the same merge the master
    stream applies per micro-batch), and the stored table is returned.
    """
    table = f"{sess.new_workspace(spark, 'master-merge')}/master_latest"
    lines = master_records(spark, root).select(
        "report_id", "version", "status", "severity", "loaded_at", "src_file", "line_no",
        F.when(F.col("version").isNotNull(), F.array("version"))
        .otherwise(F.array().cast("array<int>")).alias("seen_versions"))
    merge.merge_batch(lines, 0, table, ["report_id"], rec_streams.latest_master_reducer,
                      rec_streams.MASTER_DDL)
    return merge.read_latest(spark, table, rec_streams.MASTER_DDL).select(
        "report_id", "version", "status", "severity", "loaded_at",
        F.size("seen_versions").cast("int").alias("versions"))


def flatten_findings_parts(spark: SparkSession, root: str) -> DataFrame:
    """One row per damaged part, keeping findings without parts and records without findings."""
    return cur.flatten_findings_parts(_parsed_master(spark, root))


def flatten_txn_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per batch item, keeping batches without items and transactions without batches."""
    return cur.flatten_txn_items(cur.parse_txn(src.txn_json(spark, root)))


def report_geo_points(spark: SparkSession, root: str) -> DataFrame:
    """Site coordinates and location of each master line, with a flag for a usable point."""
    return cur.geo_points(master_records(spark, root))


def report_geo_context(spark: SparkSession, root: str) -> DataFrame:
    """Site location attributes of each master line, and whether the site code matches the airport."""
    return cur.geo_context(cur.geo_points(master_records(spark, root)), src.locations(spark, root))


def report_media_links(spark: SparkSession, root: str) -> DataFrame:
    """Current image and video paths per report id, with their total size."""
    return cur.media_links(src.media_listing(spark, root))


def report_txn_totals(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, items, quantities and amounts per known report and currency."""
    items = cur.flatten_txn_items(cur.parse_txn(src.txn_json(spark, root)))
    return cur.txn_totals(items, latest_reports(spark, root))


def curated_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Build the curated table, storing each flattening step as its own table.

    Steps: typed master lines, their findings and parts, quarantined lines, typed
    transactions, their batch items, then the curated table itself. Each is written and read back before the next
    step uses it, which also cuts the lineage of the JSON parsing.
    """
    ws = sess.new_workspace(spark, "curated")

    def step(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{ws}/{name}")
        return spark.read.parquet(f"{ws}/{name}")

    parsed = _parsed_master(spark, root)
    records = step("master_records", cur.master_records(parsed))
    step("findings_parts", cur.flatten_findings_parts(parsed))
    step("json_quarantine", cur.quarantine_lines(src.master_json(spark, root), src.txn_json(spark, root)))
    txns = step("transactions", cur.parse_txn(src.txn_json(spark, root)))
    step("txn_items", cur.flatten_txn_items(txns))
    curated = cur.curated_records(records, txns, src.media_listing(spark, root), src.locations(spark, root))
    return step("curated_damage", curated)


def curated_folder(spark: SparkSession, root: str) -> str:
    """Where the curated table is stored for downstream reports until its inputs' files change."""
    inputs = ["damage_report_json", "damage_txn_json", "media_listing", "locations"]
    return common.stored_folder(spark, "curated_damage", root, inputs, lambda: cur.curated_records(
        master_records(spark, root), cur.parse_txn(src.txn_json(spark, root)),
        src.media_listing(spark, root), src.locations(spark, root)))


def curated_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored curated table."""
    return spark.read.parquet(curated_folder(spark, root))


def curated_refresh(spark: SparkSession, root: str, later: dt.datetime = LATER_RECORDS) -> DataFrame:
    """Store the curated table from what had arrived before an instant, take in the rest, and tell what changed."""
    folder = f"{sess.new_workspace(spark, 'curated-refresh')}/tables"
    feeds = [(src.master_json(spark, root), "loaded_at"), (src.txn_json(spark, root), "loaded_at"), (src.media_listing(spark, root), "registered_at")]
    locations = src.locations(spark, root)
    refresh.refresh_curated(folder, *[rows.where(F.col(at) < F.lit(later)) for rows, at in feeds], locations)
    before = refresh.read_curated(spark, folder).checkpoint()
    refresh.refresh_curated(folder, *[rows.where(F.col(at) >= F.lit(later)) for rows, at in feeds], locations)
    return refresh.with_change(before, refresh.read_curated(spark, folder))


def json_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often each tracked nested field is present or empty in the master lines."""
    return cur.field_coverage(_parsed_master(spark, root))


def orphan_media(spark: SparkSession, root: str) -> DataFrame:
    """Current images and videos whose name links to no master report."""
    media = stage_ops.latest_media(src.media_listing(spark, root)).select(
        "relative_path", "size",
        text.report_id_from_path(F.col("relative_path")).alias("report_id"),
        text.media_kind(F.col("relative_path")).alias("kind"),
    ).where(F.col("kind").isin("image", "video"))
    known = latest_reports(spark, root).select("report_id")
    orphans = media.join(known, "report_id", "left_anti")
    return orphans.select(
        "relative_path", "report_id",
        F.when(F.col("report_id").isNull(), F.lit("no_report_id")).otherwise(F.lit("unknown_report")).alias("reason"),
        "size")


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that refer to no master report."""
    txns = txn_json_ingest(spark, root)
    known = latest_reports(spark, root).select("report_id")
    return txns.join(known, "report_id", "left_anti").select("txn_id", "report_id", "txn_ts", "item_count")


def aircraft_damage_history(spark: SparkSession, root: str) -> DataFrame:
    """Reports, first and latest report time and severe reports per aircraft."""
    rep = latest_reports(spark, root).where(F.col("tail_num").isNotNull())
    severe = F.col("severity").isin("SUBSTANTIAL", "DESTROYED")
    return rep.groupBy("tail_num").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"),
        F.sum(F.when(severe, 1).otherwise(0)).cast("bigint").alias("severe"))


def site_damage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reports per region, airport, quarter of report and severity."""
    rep = latest_reports(spark, root)
    loc = src.locations(spark, root).select("location_id", "region", "code")
    j = rep.join(loc, "location_id", "left")
    return j.groupBy(
        "region", "code", F.year("reported_at").cast("int").alias("year"),
        text.quarter_label(F.col("reported_at")).alias("quarter"), "severity"
    ).agg(F.count(F.lit(1)).alias("reports"))


def part_damage_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each part is damaged, per damage kind, over the latest versions of reports."""
    parts = cur.flatten_findings_parts(_parsed_master(spark, root)).where(F.col("part_no").isNotNull())
    chosen = latest_reports(spark, root).select("report_id", "src_file", "line_no")
    kept = parts.join(chosen, ["report_id", "src_file", "line_no"], "left_semi")
    return kept.groupBy("part_no", "damage_kind").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("report_id").alias("reports"),
        F.avg("size_mm").alias("avg_size_mm"),
        F.max("depth_mm").alias("max_depth_mm"))


def txn_cost_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Items and amounts per currency, transaction kind and month."""
    txns = cur.parse_txn(src.txn_json(spark, root))
    items = cur.flatten_txn_items(txns)
    heads = cur.txn_records(txns).select("txn_id", "txn_ts", "kind")
    j = items.where(F.col("currency").isNotNull() & F.col("amount").isNotNull()).join(heads, "txn_id")
    return j.groupBy("currency", "kind", F.trunc(F.col("txn_ts").cast("date"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("amount").alias("total_amount"))


def _report_points(spark: SparkSession, root: str) -> DataFrame:
    """Distinct places (report_id, lat, lon) that reports name."""
    return cur.geo_points(master_records(spark, root)).where(F.col("has_point")).select("report_id", "lat", "lon").distinct()


def report_nearest_airport(spark: SparkSession, root: str) -> DataFrame:
    """Nearest airport and great-circle distance for every report point."""
    return geo.nearest(_report_points(spark, root), src.locations(spark, root), "location_id", ["code"])


def nearest_airport_large(spark: SparkSession, root: str) -> DataFrame:
    """Nearest landing place of the worldwide register, of any kind, for every report point."""
    return geo.nearest(_report_points(spark, root), src.read_table(spark, root, "airfields"), "airfield_id", ["name", "kind"])


def damage_delay_impact(spark: SparkSession, root: str) -> DataFrame:
    """How each damaged aircraft flew in the 30 days before and after its report, and how long it stood idle."""
    return fl.around_reports(latest_reports(spark, root), src.flights(spark, root))


def report_flight_match(spark: SparkSession, root: str) -> DataFrame:
    """Each report's aircraft's last flight on or before the report date."""
    rep = latest_reports(spark, root).select("report_id", "tail_num", "reported_at")
    return asof.last_flight_before(rep, src.flights(spark, root))


def report_site_delay_context(spark: SparkSession, root: str) -> DataFrame:
    """Each report with the delay summary of its site airport in the quarter it was reported."""
    rep = latest_reports(spark, root).select(
        "report_id", "site_code",
        F.year("reported_at").cast("int").alias("year"),
        text.quarter_label(F.col("reported_at")).alias("quarter"))
    stats = fl.airport_quarter_delays(src.flights(spark, root), src.locations(spark, root)).select(
        F.col("origin").alias("site_code"), "year", "quarter", "flights_cnt", "late_cnt", "avg_arr_delay")
    return rep.join(stats, ["site_code", "year", "quarter"], "left").select(
        "report_id", "site_code", "year", "quarter", "flights_cnt", "late_cnt", "avg_arr_delay")


def damage_severity_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the severity classifier on findings and predict the held-out reports; saves the model."""
    reports = latest_reports(spark, root).where(F.col("severity").isNotNull())
    parts = cur.flatten_findings_parts(_parsed_master(spark, root))
    chosen = reports.select("report_id", "src_file", "line_no", "severity")
    return models.severity_model(chosen, parts, sess.new_workspace(spark, "severity-model"))


def recurring_damage(spark: SparkSession, root: str) -> DataFrame:
    """Damage that came back to a zone of an aircraft, and whether a repair was booked since the report before."""
    chosen = latest_reports(spark, root).select("report_id", "src_file", "line_no", "tail_num", "reported_at")
    found = cur.flatten_findings_parts(_parsed_master(spark, root)).select("report_id", "src_file", "line_no", "zone")
    zones = found.where("zone IS NOT NULL").join(chosen, ["report_id", "src_file", "line_no"])
    repairs = cur.txn_records(cur.parse_txn(src.txn_json(spark, root))).where("kind = 'REPAIR'")
    return history.recurring_damage(zones, repairs)


def aircraft_risk_features(spark: SparkSession, root: str) -> DataFrame:
    """Per aircraft and month, its flying and damage history before the month, and whether damage followed."""
    return history.risk_features(src.flights(spark, root), latest_reports(spark, root), FIRST_MONTH, LAST_MONTH)
