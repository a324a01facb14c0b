"""Keep the curated table up to date by rewriting only the partitions of reports that new rows concern.

What has arrived in the three feeds is stored by a hash of the report id, as the curated table itself is.
New rows tell which of these buckets change; only their lines are read and parsed again, and only their
curated rows are written. Taking in the same rows twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import session as sess
from hangar.functions import text
from hangar.operators import curation as cur

#: Partitions of each stored table. More of them make a refresh touch less of a large table.
BUCKETS = 64


def _bucketed(rows: DataFrame, report_id: Column) -> DataFrame:
    found = rows.withColumn("bucket", F.pmod(F.xxhash64(report_id), F.lit(BUCKETS)).cast("int"))
    return found.where(report_id.isNotNull() & (report_id != ""))


def _stored(spark: SparkSession, path: str, buckets: set[int], schema) -> DataFrame:
    """The rows of some buckets of a stored table; none if there is no table yet."""
    if not sess.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("bucket").isin(*buckets))


def _replace(rows: DataFrame, path: str) -> None:
    """Write the buckets that ``rows`` has and leave the others as they are. Rows may come from the same table."""
    (rows.checkpoint().hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def refresh_curated(folder: str, master: DataFrame, txns: DataFrame, media: DataFrame, locations: DataFrame) -> set[int]:
    """Take new rows of the three feeds into the tables below ``folder`` and return the buckets that were rewritten.

    Master and transaction lines that are not JSON objects are appended to a quarantine table. A transaction
    is expected to stay with its report.
    """
    spark = master.sparkSession
    sess.checkpoint_root(spark)
    valid = cur.is_json_object(F.col("body"))
    line_id = cur.clean_report_id(F.from_json("body", "report_id string")["report_id"])
    arrived = {"master": _bucketed(master.where(valid), line_id), "transactions": _bucketed(txns.where(valid), line_id),
               "media": _bucketed(media, text.report_id_from_path(F.col("relative_path")))}
    cur.quarantine_lines(master, txns).write.mode("append").parquet(f"{folder}/quarantine")

    changed: set[int] = set()
    for name, rows in arrived.items():
        new = rows.distinct().checkpoint()
        buckets = {r.bucket for r in new.select("bucket").distinct().collect()}  # no more than BUCKETS
        if buckets:
            _replace(_stored(spark, f"{folder}/{name}", buckets, new.schema).unionByName(new).distinct(), f"{folder}/{name}")
        changed |= buckets
    if changed:
        lines, transactions, files = (_stored(spark, f"{folder}/{name}", changed, rows.schema).drop("bucket") for name, rows in arrived.items())
        curated = cur.curated_records(cur.master_records(cur.parse_master(lines)), cur.parse_txn(transactions), files, locations)
        _replace(_bucketed(curated, F.col("report_id")), f"{folder}/curated")
    return changed


def read_curated(spark: SparkSession, folder: str) -> DataFrame:
    """The stored curated table."""
    return spark.read.parquet(f"{folder}/curated").select(*cur.CURATED_COLUMNS)


def with_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add to each row of a curated table whether it is new, changed or the same, compared with an earlier state."""
    key = ["report_id", "version"]
    whole = F.struct(*[c for c in after.columns if c not in key])
    old = before.select(*[F.col(k).alias(f"_{k}") for k in key], whole.alias("_old"))
    same_key = (F.col("report_id") == F.col("_report_id")) & F.col("version").eqNullSafe(F.col("_version"))
    change = F.when(F.col("_report_id").isNull(), "new").when(whole.eqNullSafe(F.col("_old")), "same").otherwise("changed")
    return after.join(old, same_key, "left").select(*after.columns, change.alias("change"))
