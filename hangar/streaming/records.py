"""Stateful streams: quarterly delay statistics, the media catalog and master records.

Each stream runs with ``availableNow`` and a checkpoint, so a restart resumes where the
last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import session as sess
from hangar.functions import text
from hangar.operators import curation as cur
from hangar.sources.stage import table_glob
from hangar.sources.tables import FLIGHTS_SCHEMA, JSON_FEED_SCHEMA, MEDIA_LISTING_SCHEMA
from hangar.streaming import merge


def table_stream(spark: SparkSession, schema, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """A table below ``root`` as a stream; files of any age are taken."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(table_glob(root, f"{table}.parquet"))


def _run(q) -> None:
    q.awaitTermination()


# ------------------------------------------------------------------ quarterly statistics

STATS_DDL = "year int, quarter string, flights_cnt bigint, avg_arr_delay double, batch_id bigint"


def run_quarter_stats(spark: SparkSession, root: str, workspace: str,
                      max_files: int | None = None) -> DataFrame:
    """Running count and mean arrival delay per stored quarter over a stream of flights.

    The streaming aggregate keeps (count, sum) per quarter in the state store; in update
    mode each micro-batch emits only the quarters it changed, which are written to that
    batch's folder. The current table is the newest row per quarter across batches.
    """
    flights = table_stream(spark, FLIGHTS_SCHEMA, root, "flights", max_files)
    agg = flights.where(F.col("arr_delay").isNotNull()).groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("flights_cnt"), F.avg("arr_delay").alias("avg_arr_delay"))

    def write_updates(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(f"{workspace}/updates/batch={batch_id}")

    _run(agg.writeStream.outputMode("update").foreachBatch(write_updates)
         .option("checkpointLocation", f"{workspace}/_checkpoint").trigger(availableNow=True).start())
    if sess.path_exists(spark, f"{workspace}/updates"):
        updates = spark.read.parquet(f"{workspace}/updates").drop("batch")
    else:
        updates = spark.createDataFrame([], STATS_DDL)
    return merge.latest_by(["year", "quarter"], F.col("batch_id"),
                           ["year", "quarter", "flights_cnt", "avg_arr_delay", "batch_id"])(updates) \
        .drop("batch_id")


# ------------------------------------------------------------------ media catalog

MEDIA_DDL = ("relative_path string, size bigint, last_modified timestamp, etag string, "
             "registered_at timestamp, kind string, report_id string")


def run_media_catalog(spark: SparkSession, root: str, workspace: str,
                      max_files: int | None = None) -> DataFrame:
    """Upsert media listing rows by path; a later registration replaces the earlier row."""
    media = table_stream(spark, MEDIA_LISTING_SCHEMA, root, "media_listing", max_files).select(
        "relative_path", "size", "last_modified", "etag", "registered_at",
        text.media_kind(F.col("relative_path")).alias("kind"),
        text.report_id_from_path(F.col("relative_path")).alias("report_id"))
    table = f"{workspace}/media_catalog"
    cols = ["relative_path", "size", "last_modified", "etag", "registered_at", "kind", "report_id"]
    reducer = merge.latest_by(["relative_path"], F.struct("registered_at", "etag", "size"), cols)
    _run(media.writeStream.foreachBatch(
        lambda df, bid: merge.merge_batch(df, bid, table, ["relative_path"], reducer, MEDIA_DDL))
        .option("checkpointLocation", f"{workspace}/_checkpoint").trigger(availableNow=True).start())
    return merge.read_latest(spark, table, MEDIA_DDL).select(
        "relative_path", "size", "last_modified", "etag", "kind", "report_id")


# ------------------------------------------------------------------ master records

MASTER_DDL = ("report_id string, version int, status string, severity string, "
              "loaded_at timestamp, src_file string, line_no int, seen_versions array<int>")
QUARANTINE_DDL = "src_file string, line_no int, loaded_at timestamp, body_chars int"


def latest_master_reducer(df: DataFrame) -> DataFrame:
    """Per report: the line with the highest version (then later load, larger file, larger
    line) and every version seen."""
    order = F.struct("version", "loaded_at", "src_file", "line_no")
    return df.groupBy("report_id").agg(
        F.max_by(F.struct("version", "status", "severity", "loaded_at", "src_file", "line_no"),
                 order).alias("w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_versions")))).alias("seen_versions"),
    ).select("report_id", "w.version", "w.status", "w.severity", "w.loaded_at", "w.src_file",
             "w.line_no", "seen_versions")


def run_master_records(spark: SparkSession, root: str, workspace: str,
                       max_files: int | None = None) -> DataFrame:
    """Ingest master JSON lines as they load; keep the newest version per report.

    Invalid lines go to a quarantine folder per batch; valid lines are merged by report id,
    keeping the highest version (then later load, larger file, larger line) and the set of
    versions seen so far.
    """
    lines = table_stream(spark, JSON_FEED_SCHEMA, root, "damage_report_json", max_files)
    table = f"{workspace}/master_latest"

    def process(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(~cur.is_json_object(F.col("body"))).select(
            "src_file", "line_no", "loaded_at", F.length("body").cast("int").alias("body_chars"))
        bad.write.mode("overwrite").parquet(f"{workspace}/quarantine/batch={batch_id}")
        recs = cur.master_records(cur.parse_master(batch)).select(
            "report_id", "version", "status", "severity", "loaded_at", "src_file", "line_no",
            F.when(F.col("version").isNotNull(), F.array("version"))
            .otherwise(F.array().cast("array<int>")).alias("seen_versions"))
        merge.merge_batch(recs, batch_id, table, ["report_id"], latest_master_reducer, MASTER_DDL)

    _run(lines.writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{workspace}/_checkpoint").trigger(availableNow=True).start())
    return merge.read_latest(spark, table, MASTER_DDL).select(
        "report_id", "version", "status", "severity", "loaded_at",
        F.size("seen_versions").cast("int").alias("versions"))
