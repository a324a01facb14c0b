"""Jobs over JSON whose fields nobody listed beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import session as sess
from hangar.operators import curation as cur
from hangar.operators import json_fields
from hangar.sources import tables as src


def json_flatten_any(spark: SparkSession, root: str) -> DataFrame:
    """All values of both record feeds by their path. The merged schema and lines that are no objects are stored beside them."""
    workspace = sess.new_workspace(spark, "json-fields")
    master, txns = src.master_json(spark, root), src.txn_json(spark, root)
    cur.quarantine_lines(master, txns).write.parquet(f"{workspace}/quarantine")
    feeds = [cur.distinct_lines(feed).where(cur.is_json_object(F.col("body"))).select(F.lit(name).alias("feed"), "src_file", "line_no", "body")
             for name, feed in (("master", master), ("transaction", txns))]
    json_fields.flatten_values(feeds[0].unionAll(feeds[1])).write.parquet(f"{workspace}/values")
    values = spark.read.parquet(f"{workspace}/values")
    json_fields.merged_schema(values, ["feed"]).write.parquet(f"{workspace}/schema")
    return values
