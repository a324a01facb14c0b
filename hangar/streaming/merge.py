"""Keyed merge of micro-batches into a stored table, safe to retry.

The table is a folder of snapshots ``v=<batch id>``. Merging batch ``b`` reads the newest
snapshot older than ``b``, keeps for every key the row that wins by the given order, and
writes snapshot ``b`` with overwrite. A retried batch therefore rewrites the same snapshot
from the same inputs and changes nothing; readers take the newest snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import session as sess


def _snapshot_ids(spark: SparkSession, path: str) -> list[int]:
    if not sess.path_exists(spark, path):
        return []
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[2:]))
    return sorted(ids)


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete snapshot of a merged table, or an empty one."""
    ids = _snapshot_ids(spark, path)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path}/v={ids[-1]}")


def merge_batch(batch: DataFrame, batch_id: int, path: str, key: list[str],
                reduce: Callable[[DataFrame], DataFrame], schema: str) -> None:
    """Write snapshot ``batch_id`` = reduce(previous snapshot union batch) by key."""
    spark = batch.sparkSession
    prior = [i for i in _snapshot_ids(spark, path) if i < batch_id]
    previous = spark.read.parquet(f"{path}/v={prior[-1]}") if prior else spark.createDataFrame([], schema)
    merged = reduce(previous.unionByName(batch.select(*previous.columns)))
    merged.write.mode("overwrite").parquet(f"{path}/v={batch_id}")


def latest_by(key: list[str], order: Column, columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Reducer keeping, per key, the row with the greatest ``order``."""
    def reduce(df: DataFrame) -> DataFrame:
        others = [c for c in columns if c not in key]
        return df.groupBy(*key).agg(F.max_by(F.struct(*others), order).alias("_w")).select(
            *key, *[F.col(f"_w.{c}").alias(c) for c in others])
    return reduce
