"""Jobs over the run log of the scheduled document steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangar.functions import text
from hangar.operators import timeline
from hangar.sources import tables as src

DOC_STEPS = ["DOCS_T1_INGEST", "DOCS_T2_PARSE", "DOCS_T3_PUBLISH"]
STEP_NAME_PATTERN = "%docs_t%"


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return src.task_runs(spark, root).dropDuplicates(["run_id"])


def recent_runs(runs: DataFrame, hours: int = 6, cap: int = 50,
                name_pattern: str = STEP_NAME_PATTERN) -> DataFrame:
    """Runs of the last ``hours`` before the latest scheduled run, capped at ``cap`` most
    recently scheduled, then filtered by name; newest completion first (running first).

    The cap is a top-k (each task keeps ``cap`` rows); "now" is a scalar subquery.
    """
    now = runs.select(F.max("scheduled_time")).scalar()
    window = runs.where((F.col("scheduled_time") >= now - F.expr(f"INTERVAL {hours} HOURS"))
                        & (F.col("scheduled_time") <= now))
    capped = window.orderBy(F.desc("scheduled_time"), F.desc("run_id")).limit(cap)
    named = capped.where(F.col("name").ilike(name_pattern))
    w = Window.orderBy(F.desc_nulls_first("completed_time"), F.desc("run_id"))
    return named.select(F.row_number().over(w).cast("int").alias("rank"), "name", "state",
                        "error_message", "scheduled_time", "completed_time")


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Recent runs of the document steps, newest completion first."""
    return recent_runs(_runs(spark, root))


def task_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs, outcomes, failure rate and durations per task."""
    r = _runs(spark, root)
    secs = F.when(F.col("completed_time").isNotNull() & F.col("query_start_time").isNotNull(),
                  (F.unix_micros("completed_time") - F.unix_micros("query_start_time")) / 1e6)

    def state(s: str):
        return F.sum(F.when(F.col("state") == s, 1).otherwise(0)).cast("bigint")
    return r.groupBy(F.upper("name").alias("task")).agg(
        F.count(F.lit(1)).alias("runs"), state("SUCCEEDED").alias("succeeded"),
        state("FAILED").alias("failed"), state("SKIPPED").alias("skipped"),
        F.avg(secs).alias("avg_seconds"), F.max(secs).alias("max_seconds"),
    ).select("task", "runs", "succeeded", "failed", "skipped",
             (F.col("failed") / F.col("runs")).alias("failure_rate"), "avg_seconds", "max_seconds")


def latest_run_per_task(spark: SparkSession, root: str) -> DataFrame:
    """The most recently scheduled run of every task."""
    r = _runs(spark, root)
    return r.groupBy(F.upper("name").alias("task")).agg(F.max_by(
        F.struct("run_id", "state", "error_message", "scheduled_time", "completed_time"),
        F.struct("scheduled_time", "run_id")).alias("v")).select(
        "task", "v.run_id", "v.state", "v.error_message", "v.scheduled_time", "v.completed_time")


def failed_runs_report(spark: SparkSession, root: str) -> DataFrame:
    """Failures of the document steps per task, day and error kind."""
    r = _runs(spark, root).where((F.col("state") == "FAILED") & F.col("name").ilike(STEP_NAME_PATTERN))
    kind = F.when(F.col("error_message").contains(":"),
                  F.trim(F.substring_index("error_message", ":", 1))).otherwise(F.col("error_message"))
    return r.groupBy(F.upper("name").alias("task"), F.to_date("scheduled_time").alias("day"),
                     kind.alias("error_kind")).agg(F.count(F.lit(1)).alias("failures"))


def graph_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How far each scheduled run of the three-step graph got and how it ended."""
    r = _runs(spark, root).where(F.upper("name").isin(*DOC_STEPS))
    step = F.array_position(F.array(*[F.lit(s) for s in DOC_STEPS]), F.upper("name")).cast("int")
    r = r.withColumn("step", step)
    g = r.groupBy("graph_run_id").agg(
        F.count(F.lit(1)).cast("int").alias("steps"),
        F.max("step").alias("last_step"),
        F.max_by("state", F.struct("step", "scheduled_time", "run_id")).alias("final_state"),
        F.min("scheduled_time").alias("started"),
        F.max("completed_time").alias("_fin"),
        F.count("completed_time").alias("_done"),
        F.max(F.when((F.col("step") == 3) & (F.col("state") == "SUCCEEDED"), 1).otherwise(0)).alias("_ok"),
    )
    return g.select("graph_run_id", "steps", "last_step", "final_state", "started",
                    F.when(F.col("_done") == F.col("steps"), F.col("_fin")).alias("finished"),
                    (F.col("_ok") == 1).alias("complete"))


def document_waits(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """When each of ``documents`` (with registered_at) was ingested and parsed, by the outcomes of the steps' runs.

    A file is ingested by the first successful ingest run scheduled once it is there, and parsed by the first
    successful parse run scheduled after that. Runs that never completed don't count. Adds ingested_at,
    parsed_at, the whole seconds waited, and how many runs of both steps failed meanwhile (so far, if unparsed).
    """
    runs = runs.distinct().select(F.upper("name").alias("name"), "state", F.col("scheduled_time").alias("at"), "completed_time")

    def done(step: str) -> DataFrame:
        return runs.where((F.col("name") == step) & (F.col("state") == "SUCCEEDED") & F.col("completed_time").isNotNull())

    failed = runs.where(F.col("name").isin(DOC_STEPS[:2]) & (F.col("state") == "FAILED"))
    arrivals = documents.select(F.col("registered_at").alias("at")).distinct()
    ingested = timeline.first_from(arrivals, done(DOC_STEPS[0]), "completed_time").withColumnRenamed("completed_time", "ingested_at")
    parsed = timeline.first_from(ingested.select(F.col("ingested_at").alias("at")), done(DOC_STEPS[1]), "completed_time").toDF(
        "ingested_at", "parsed_at")
    waits = arrivals.join(ingested, "at", "left").join(parsed, "ingested_at", "left")
    ends = timeline.count_before(parsed.select(F.col("parsed_at").alias("at")), failed).toDF("parsed_at", "until")
    waits = waits.join(timeline.count_before(arrivals, failed), "at").join(ends, "parsed_at", "left").select(
        F.col("at").alias("registered_at"), "ingested_at", "parsed_at",
        F.floor((F.unix_micros("parsed_at") - F.unix_micros("at")) / F.lit(1_000_000)).alias("wait_seconds"),
        F.greatest(F.coalesce("until", failed.select(F.count("*")).scalar()) - F.col("n"), F.lit(0)).alias("failed_runs"))
    return documents.join(waits, "registered_at")


def document_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How long each staged PDF waited until the reports could show it, and the failed runs in between."""
    whole = F.startswith(F.col("content"), F.lit(b"%PDF-")) & F.contains(F.col("content"), F.lit(b"%%EOF"))
    named = src.stage_files(spark, root).where(whole).select(
        "relative_path", "registered_at", text.report_id_from_path(F.col("relative_path")).alias("report_id"))
    found = document_waits(named.where("report_id IS NOT NULL").distinct(), src.task_runs(spark, root))
    return found.select("relative_path", "registered_at", "report_id", "ingested_at", "parsed_at", "wait_seconds", "failed_runs")
