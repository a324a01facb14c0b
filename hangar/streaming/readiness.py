"""When each damage report became complete: four streams, one lasting state by report.

Records, transactions, documents and media arrive on their own. The state keeps the first arrival of
each kind for every report; a first arrival can only move earlier, so neither the order in which the
streams come nor how they are cut into batches changes the result, and nothing comes too late.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import session as sess
from hangar.functions import text
from hangar.operators import curation as cur

KINDS = ["record", "txn", "document", "media"]
READINESS_DDL = "report_id string, " + ", ".join(f"{kind}_at timestamp" for kind in KINDS)
QUARANTINE_DDL = "feed string, src_file string, line_no int, loaded_at timestamp, body_chars int"


def _arrivals(rows: DataFrame, kind: str, report_id: Column, at: str) -> DataFrame:
    return rows.select(report_id.alias("report_id"), F.lit(kind).alias("kind"), F.col(at).alias("at")) \
        .where("report_id IS NOT NULL AND report_id != ''")


def arrivals(master: DataFrame, txns: DataFrame, files: DataFrame, media: DataFrame) -> DataFrame:
    """(report_id, kind, at) for what arrives in any of the four feeds and counts towards a report.

    Lines count if they are JSON objects, transactions if they have an id, files if they are whole PDFs, and
    media if they are images or videos. Works on tables and on streams.
    """
    record, txn = F.from_json("body", cur.MASTER_SCHEMA), F.from_json("body", cur.TXN_SCHEMA)
    valid = cur.is_json_object(F.col("body"))
    whole = F.startswith(F.col("content"), F.lit(b"%PDF-")) & F.contains(F.col("content"), F.lit(b"%%EOF"))
    path = text.report_id_from_path(F.col("relative_path"))
    return reduce(DataFrame.unionByName, [
        _arrivals(master.where(valid), "record", cur.clean_report_id(record["report_id"]), "loaded_at"),
        _arrivals(txns.where(valid & txn["txn_id"].isNotNull()), "txn", cur.clean_report_id(txn["report_id"]), "loaded_at"),
        _arrivals(files.where(whole), "document", path, "registered_at"),
        _arrivals(media.where(text.media_kind(F.col("relative_path")).isin("image", "video")), "media", path, "registered_at")])


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The earliest arrival of each kind by report."""
    return rows.groupBy("report_id").agg(*[F.min(F.when(F.col("kind") == kind, F.col("at"))).alias(f"{kind}_at") for kind in KINDS])


def run_readiness(master: DataFrame, txns: DataFrame, files: DataFrame, media: DataFrame, workspace: str) -> None:
    """Take up what waits in the four streams, then stop; a later run goes on from there.

    Each micro-batch writes the reports it changed to a folder of its own, which a retry replaces. Lines that
    are not JSON objects go to a quarantine table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{workspace}/updates/batch={batch_id}")

    state = first_arrivals(arrivals(master, txns, files, media)).writeStream.outputMode("update").foreachBatch(write)
    bad = [feed.where(~cur.is_json_object(F.col("body"))).select(
        F.lit(name).alias("feed"), "src_file", "line_no", "loaded_at", F.length("body").cast("int").alias("body_chars"))
        for name, feed in (("master", master), ("transaction", txns))]
    quarantine = bad[0].unionByName(bad[1]).writeStream.format("parquet").option("path", f"{workspace}/quarantine")
    for name, writer in (("state", state), ("quarantine", quarantine)):
        writer.option("checkpointLocation", f"{workspace}/_checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()


def read_readiness(spark: SparkSession, workspace: str) -> DataFrame:
    """A row for each report with a master record: first arrivals, and complete_at once all four kinds are there."""
    path = f"{workspace}/updates"
    updates = spark.read.schema(READINESS_DDL).parquet(path) if sess.path_exists(spark, path) else spark.createDataFrame([], READINESS_DDL)
    columns = [f"{kind}_at" for kind in KINDS]
    first = updates.groupBy("report_id").agg(*[F.min(c).alias(c) for c in columns]).where("record_at IS NOT NULL")
    everything = reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])
    return first.withColumn("complete_at", F.when(everything, F.greatest(*columns)))
