"""How much waits before a streaming step: its source compared with the position that it has committed.

A file stream logs the files of every micro-batch before it runs and commits the batch afterwards. Files of
no committed batch still wait, whether they are new or a run failed on them. Reading the logs takes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import session as sess
from hangar.sources import stage as stage_ops
from hangar.streaming import documents as flow


def taken_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The names (file) of source files that a stream's committed micro-batches have read."""
    last = flow.last_committed(spark, checkpoint)
    if last < 0:
        return spark.createDataFrame([], "file string")
    entries = spark.read.text(f"{checkpoint}/sources/0").select(F.from_json("value", "path string, batchId bigint").alias("e"))
    return entries.where(F.col("e.batchId") <= last).select(F.substring_index("e.path", "/", -1).alias("file")).distinct()


def _by_position(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """Add ``waits``: whether a stream has yet to read the file that a row is in."""
    return rows.withColumn("file", F.col("_metadata.file_name")).join(taken.withColumn("taken", F.lit(True)), "file", "left") \
        .withColumn("waits", F.col("taken").isNull())


def _measure(waiting: DataFrame, step: str) -> DataFrame:
    return waiting.agg(F.count("*").alias("waiting"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("waiting_bytes"),
                       F.min("last_modified").alias("oldest_modified")).select(
        F.lit(step).alias("step"), "waiting", "waiting_bytes", "oldest_modified", (F.col("waiting") > 0).alias("has_data"))


def measure_backlog(spark: SparkSession, feed: str, tables: flow.DocumentTables) -> DataFrame:
    """What waits before the ingest and the parse step: versions, their bytes, and the earliest modified time.

    Versions that a registration feed lists again count once, and not at all once the step has taken them.
    """
    listed = _by_position(spark.read.schema(flow.FEED_SCHEMA).parquet(feed), taken_files(spark, tables.ingest_checkpoint))
    versions = listed.groupBy(*stage_ops.VERSION_KEY).agg(
        F.min("waits").alias("waits"), F.first("size").alias("size"), F.min("last_modified").alias("last_modified"))
    found = _measure(versions.where("waits"), "ingest")
    if sess.path_exists(spark, tables.raw_catalog):
        raw = _by_position(spark.read.schema(flow.RAW_CATALOG_SCHEMA).parquet(tables.raw_catalog), taken_files(spark, tables.parse_checkpoint))
        return found.unionByName(_measure(raw.where("waits").withColumnRenamed("file_size", "size"), "parse"))
    return found.unionByName(_measure(versions.limit(0), "parse"))
