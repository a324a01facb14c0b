"""Jobs that run the streaming steps: the scheduled cycle, restart recovery, stateful streams."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import session as sess
from hangar.plans import common, reports, views
from hangar.sources import stage as stage_ops
from hangar.sources import tables as src
from hangar.streaming import documents as flow
from hangar.streaming import records as rec_streams

UTC = dt.timezone.utc
SECOND_WAVE_FROM = dt.datetime(2025, 2, 15, tzinfo=UTC)
STEP_NAMES = ["DOCS_T1_INGEST", "DOCS_T2_PARSE", "DOCS_T3_PUBLISH"]
RUN_LOG_DDL = ("name string, state string, error_message string, scheduled_time timestamp, "
               "query_start_time timestamp, completed_time timestamp")


def _now() -> dt.datetime:
    return dt.datetime.now(tz=UTC)


def publish_views(spark: SparkSession, root: str, tables: flow.DocumentTables) -> None:
    """T3: (re)define both final report views over the processed catalog."""
    reports.publish_reports(spark, root, tables, views.partition_period(reports.PERIOD_YEAR, reports.PERIOD_QUARTER),
                            views.date_period(reports.PERIOD_START, reports.PERIOD_END))


def run_cycle(spark: SparkSession, steps: list[tuple[str, Callable[[], object]]], run_log: str) -> bool:
    """Run the steps in order, appending one run-log row per step; after a failure the later
    steps are logged as skipped and not run. Returns whether every step succeeded."""
    scheduled = _now()
    rows, failed = [], False
    for name, step in steps:
        if failed:
            rows.append((name, "SKIPPED", None, scheduled, None, _now()))
            continue
        started = _now()
        try:
            step()
            rows.append((name, "SUCCEEDED", None, scheduled, started, _now()))
        except Exception as exc:
            failed = True
            rows.append((name, "FAILED", f"{type(exc).__name__}: {exc}", scheduled, started, _now()))
    spark.createDataFrame(rows, RUN_LOG_DDL).write.mode("append").parquet(run_log)
    return not failed


def document_cycle_steps(spark: SparkSession, root: str, feed: str,
                         tables: flow.DocumentTables) -> list[tuple[str, Callable[[], object]]]:
    """The ingest, parse and publish steps of one cycle over a registration feed."""
    key, expires = common.url_key(spark), common.url_expires(spark)
    stage = src.stage_files(spark, root)
    return [
        (STEP_NAMES[0], lambda: flow.run_ingest(spark, feed, tables, key, expires)),
        (STEP_NAMES[1], lambda: flow.run_parse(spark, stage, tables)),
        (STEP_NAMES[2], lambda: publish_views(spark, root, tables)),
    ]


def incremental_cycle(spark: SparkSession, root: str,
                      second_wave_from: dt.datetime = SECOND_WAVE_FROM) -> DataFrame:
    """Register the stage in two refreshes and run the cycle after each, then once idle.

    Each refresh appends the newly registered versions to the registration feed; each cycle
    ingests, parses and publishes whatever is new and logs its steps. The idle cycle must
    add no catalog rows.
    """
    ws = sess.new_workspace(spark, "cycle")
    feed, run_log = f"{ws}/registration_feed", f"{ws}/run_log"
    tables = flow.DocumentTables(f"{ws}/tables")
    listing = src.stage_listing(spark, root)
    steps = document_cycle_steps(spark, root, feed, tables)
    waves = [listing.where(F.col("registered_at") < F.lit(second_wave_from)),
             listing.where(F.col("registered_at") >= F.lit(second_wave_from))]
    for wave in waves:
        flow.append_registrations(wave, feed)
        if not run_cycle(spark, steps, run_log):
            raise RuntimeError(f"a step of the cycle failed; see the run log in {run_log}")
    before = flow.read_processed_catalog(spark, tables).count()
    if not run_cycle(spark, steps, run_log):
        raise RuntimeError(f"a step of the idle cycle failed; see the run log in {run_log}")
    after = flow.read_processed_catalog(spark, tables)
    if after.count() != before:
        raise RuntimeError("an idle cycle added catalog rows")
    return after


def ingest_restart_recovery(spark: SparkSession, root: str, versions_per_file: int | None = None) -> DataFrame:
    """Stop both streams after their first micro-batch, restart them from their own
    checkpoints, and return the processed catalog.

    The first micro-batch takes one file of the registration feed, a tenth of all versions if
    ``versions_per_file`` is not given. The restarted streams take all that is left at once, so
    the number of micro-batches is the same for a stage of any size.
    """
    ws = sess.new_workspace(spark, "restart")
    feed = f"{ws}/registration_feed"
    tables = flow.DocumentTables(f"{ws}/tables")
    key, expires = common.url_key(spark), common.url_expires(spark)
    stage = src.stage_files(spark, root)
    listing = src.stage_listing(spark, root)
    if versions_per_file is None:
        versions_per_file = stage_ops.file_versions(listing).count() // 10 + 1
    flow.publish_registrations(listing, feed, versions_per_file)
    flow.run_ingest(spark, feed, tables, key, expires, max_files_per_trigger=1, max_batches=1)
    flow.run_parse(spark, stage, tables, max_files_per_trigger=1, max_batches=1)
    flow.run_ingest(spark, feed, tables, key, expires)
    flow.run_parse(spark, stage, tables)
    return flow.read_processed_catalog(spark, tables)


def stream_quarter_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly delay statistics maintained by a stateful stream over the flight table."""
    return rec_streams.run_quarter_stats(spark, root, sess.new_workspace(spark, "quarter-stats"))


def stream_media_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The media catalog kept current by a stream over the media listing."""
    return rec_streams.run_media_catalog(spark, root, sess.new_workspace(spark, "media-stream"))


def stream_master_records(spark: SparkSession, root: str) -> DataFrame:
    """Latest master record per report kept by a stream over the master feed."""
    return rec_streams.run_master_records(spark, root, sess.new_workspace(spark, "master-stream"))
