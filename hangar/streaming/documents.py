"""Incremental document flow as Structured Streaming queries.

* Ingest (T1): the stage's registration feed, read as a file stream, becomes the append-only
  raw file catalog. Exact repeated versions are dropped with streaming de-duplication on the
  version key; the Parquet sink with its checkpoint makes every version land exactly once.
  No file bytes are read.
* Parse (T2): the raw catalog sink, read as a stream with its own checkpoint, is joined to
  the stage bytes, parsed, and appended to the processed catalog and the quarantine table.
  Each micro-batch writes into folders named by its batch id with overwrite, so a retried
  batch replaces its own output instead of adding rows twice.

Both run with ``availableNow`` triggers: a run consumes whatever is waiting, in bounded
micro-batches, then stops; a run with nothing new writes nothing.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hangar import session as sess
from hangar.operators import documents as docs
from hangar.operators import ordering
from hangar.sources import stage as stage_ops
from hangar.sources.tables import LAKE_DATABASE, STAGE_SCHEMA

RAW_CATALOG_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_url", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("insert_ts", T.TimestampType()),
])


@dataclass(frozen=True)
class DocumentTables:
    """Where one deployment of the document flow keeps its tables and checkpoints."""

    root: str

    @property
    def raw_catalog(self) -> str:
        return f"{self.root}/raw_file_catalog"

    @property
    def processed_catalog(self) -> str:
        return f"{self.root}/processed_file_catalog"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/parse_quarantine"

    @property
    def ingest_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/ingest"

    @property
    def parse_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/parse"


def declare_raw_catalog(spark: SparkSession, tables: DocumentTables) -> str:
    """Declare the raw catalog as a typed table over its folder, with a default load time.

    The table gets a new name in the library's own database, so no other table is touched; the
    qualified name is returned. It is for reading: rows come in through the ingest stream only.
    """
    name = f"{LAKE_DATABASE}.raw_file_catalog_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {LAKE_DATABASE} LOCATION '{sess.shared_path(spark, 'lake.db')}'")
    spark.sql(
        f"CREATE TABLE {name} (file_name STRING, file_url STRING, file_size BIGINT, "
        "last_modified TIMESTAMP, insert_ts TIMESTAMP DEFAULT current_timestamp()) "
        f"USING parquet LOCATION '{tables.raw_catalog}'")
    return name


FEED_SCHEMA = T.StructType(STAGE_SCHEMA.fields + [T.StructField("feed_block", T.LongType())])


def stage_stream(spark: SparkSession, feed_dir: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The stage's registration feed as a stream of listing rows (bytes not selected).

    Files of any age are taken: discovery never skips a file for its modified time. ``glob``
    names one table below ``feed_dir``, stored as a file or as a folder of part files.
    """
    schema = STAGE_SCHEMA if glob else FEED_SCHEMA
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    path = stage_ops.table_glob(feed_dir, glob) if glob else feed_dir
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*stage_ops.LISTING_COLUMNS)


@contextmanager
def _task_per_core(spark: SparkSession, small: bool):
    """While small micro-batches run, deal their rows to a task for each core, not to every shuffle partition.

    Every partition costs a task, a state file and output files in each micro-batch, however few rows it has.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    if small:
        spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _run_stream(writer, max_batches: int | None):
    """Run to completion with availableNow, or stop after ``max_batches`` committed batches."""
    if not max_batches:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    q = writer.trigger(processingTime="100 milliseconds").start()
    try:
        while q.isActive:
            progress = q.lastProgress
            if progress and progress["batchId"] + 1 >= max_batches:
                break
            time.sleep(0.1)
    finally:
        q.stop()
    if q.exception():
        raise q.exception()
    return q


def run_ingest(spark: SparkSession, feed_dir: str, tables: DocumentTables, url_key: str,
               url_expires: dt.datetime, glob: str | None = None,
               max_files_per_trigger: int | None = None, max_batches: int | None = None) -> int:
    """T1: append newly registered versions to the raw catalog. Returns micro-batches run.

    With ``max_files_per_trigger`` each micro-batch is bounded, and its catalog rows (a few
    hundred bytes each) are written as one file, so a downstream stream taking one file per
    trigger sees exactly one ingest batch per micro-batch.
    """
    versions = stage_stream(spark, feed_dir, glob, max_files_per_trigger).dropDuplicates(
        stage_ops.VERSION_KEY)
    rows = stage_ops.raw_catalog_rows(versions, url_key, url_expires)
    if max_files_per_trigger:
        rows = rows.repartition(1)
    writer = (rows.writeStream.format("parquet")
              .option("checkpointLocation", tables.ingest_checkpoint)
              .option("path", tables.raw_catalog)
              .outputMode("append"))
    with _task_per_core(spark, bool(max_files_per_trigger)):
        return _committed(spark, tables.ingest_checkpoint, lambda: _run_stream(writer, max_batches))


def last_committed(spark: SparkSession, checkpoint: str) -> int:
    """The number of the last micro-batch that a stream committed, or -1."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(name) for name in names if name.isdigit()), default=-1)


def _committed(spark: SparkSession, checkpoint: str, run: Callable[[], object]) -> int:
    """Run a stream and count the micro-batches it committed, by the last batch in its checkpoint."""
    before = last_committed(spark, checkpoint)
    run()
    return last_committed(spark, checkpoint) - before


def parse_batch(batch: DataFrame, batch_id: int, stage: DataFrame, tables: DocumentTables) -> None:
    """Parse one micro-batch of raw catalog rows and write its two outputs idempotently."""
    parsed = docs.parse_catalog_rows(docs.attach_content(batch, stage)).persist()
    try:
        docs.processed_rows(parsed).write.mode("overwrite").parquet(
            f"{tables.processed_catalog}/batch_id={batch_id}")
        docs.quarantine_rows(parsed).write.mode("overwrite").parquet(
            f"{tables.quarantine}/batch_id={batch_id}")
    finally:
        parsed.unpersist()


def run_parse(spark: SparkSession, stage: DataFrame, tables: DocumentTables,
              max_files_per_trigger: int | None = None, max_batches: int | None = None,
              nested: bool = False) -> int:
    """T2: parse raw catalog rows appended since the last run. Returns micro-batches run.

    ``nested`` also looks into the catalog's subfolders, where :mod:`hangar.streaming.catalog` keeps
    what its stream ingested.
    """
    reader = spark.readStream.schema(RAW_CATALOG_SCHEMA).option("recursiveFileLookup", str(nested).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(tables.raw_catalog)
    writer = (raw.writeStream
              .foreachBatch(lambda df, bid: parse_batch(df, bid, stage, tables))
              .option("checkpointLocation", tables.parse_checkpoint))
    with _task_per_core(spark, bool(max_files_per_trigger)):
        return _committed(spark, tables.parse_checkpoint, lambda: _run_stream(writer, max_batches))


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch folders of a table, or an empty table before the first batch."""
    if not _has_parquet(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


def _has_parquet(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


PROCESSED_DDL = (
    "file_name string, file_url string, file_size bigint, last_modified timestamp, "
    "raw_insert_ts timestamp, insert_ts timestamp, report_id string, pdf_metadata variant, "
    "pdf_body string, page_count bigint, char_count bigint"
)
QUARANTINE_DDL = (
    "file_name string, last_modified timestamp, file_size bigint, reason string, error string"
)


def read_raw_catalog(spark: SparkSession, tables: DocumentTables) -> DataFrame:
    """The raw catalog written by the ingest stream (empty before the first run)."""
    if not _has_parquet(spark, tables.raw_catalog):
        return spark.createDataFrame([], RAW_CATALOG_SCHEMA)
    return spark.read.schema(RAW_CATALOG_SCHEMA).parquet(tables.raw_catalog)


def read_processed_catalog(spark: SparkSession, tables: DocumentTables) -> DataFrame:
    """The processed catalog written by the parse stream (empty before the first run)."""
    return _read_batches(spark, tables.processed_catalog, PROCESSED_DDL).select(
        *docs.PROCESSED_COLUMNS)


def read_quarantine(spark: SparkSession, tables: DocumentTables) -> DataFrame:
    """The quarantine written by the parse stream (empty before the first run)."""
    return _read_batches(spark, tables.quarantine, QUARANTINE_DDL).select(
        "file_name", "last_modified", "file_size", "reason", "error")


def publish_registrations(listing: DataFrame, feed_dir: str, versions_per_file: int,
                          mode: str = "overwrite") -> int:
    """Write the stage's registered versions as a feed of files of at most N versions each.

    Versions are numbered densely in registration order (see
    :func:`hangar.operators.ordering.with_positions`). Each block of N numbers is written to
    its own folder, so a file stream with one file per trigger reads at most N versions per
    micro-batch. Returns the number of files written.
    """
    versions = stage_ops.file_versions(listing)
    numbered = ordering.with_positions(versions, ["registered_at", "relative_path"], "seq")
    blocks = numbered.withColumn("feed_block", F.floor(F.col("seq") / versions_per_file)).drop("seq")
    (blocks.repartition("feed_block")
     .withColumn("content", F.lit(None).cast("binary"))
     .write.mode(mode).partitionBy("feed_block").parquet(feed_dir))
    return blocks.select("feed_block").distinct().count()


def append_registrations(listing: DataFrame, feed_dir: str) -> None:
    """Add the stage's registered versions to a feed, in as many files as the listing has tasks.

    Versions that the feed has already may come again; the ingest stream takes each once.
    """
    (stage_ops.file_versions(listing).withColumn("content", F.lit(None).cast("binary"))
     .write.mode("append").parquet(f"{feed_dir}/feed_block=0"))
