"""New and changed files of a storage folder as a stream, found by looking at the folder alone.

Every trigger lists the folder once. A file counts as new when the listing before did not hold it with the
same size and modification time, so hidden names, empty files, old modification times and files that come
back after a deletion all arrive, which the built-in file sources don't promise.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import sys
import time
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from hangar.sources import objects

# Ship the module by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTED = "relative_path string, size bigint, last_modified timestamp"
ARRIVED = f"{LISTED}, sha256 string, taken_at timestamp, batch bigint"
_ROWS = 10_000


class FolderListing(DataSource):
    """The stream ``folder_listing``: all files below the option ``path``, listed anew for every trigger."""

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return LISTED

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingReader(self.options["path"])


class _ListingReader(DataSourceStreamReader):
    """Offsets are the times of listings. Each folder at the top is listed by a task of its own."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"listed": 0}

    def latestOffset(self) -> dict:
        return {"listed": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        system, base = objects.locate(self.folder)
        top = system.get_file_info(fs.FileSelector(base, allow_not_found=True))
        return [InputPartition(None), *[InputPartition(f.base_name) for f in top if f.type == fs.FileType.Directory]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        system, base = objects.locate(self.folder)
        below = partition.value
        chosen = fs.FileSelector(base if below is None else f"{base}/{below}", allow_not_found=True, recursive=below is not None)
        files = [f for f in system.get_file_info(chosen) if f.type == fs.FileType.File]
        for first in range(0, len(files), _ROWS):
            part = files[first:first + _ROWS]
            yield pa.RecordBatch.from_arrays([
                pa.array([f.path[len(base):].lstrip("/") for f in part], pa.string()), pa.array([f.size for f in part], pa.int64()),
                pa.array([f.mtime_ns // 1000 for f in part], pa.int64()).cast(pa.timestamp("us", "UTC"))],
                ["relative_path", "size", "last_modified"])


def with_digests(files: DataFrame, folder: str) -> DataFrame:
    """Open every listed file below ``folder`` and add its SHA-256; files deleted since the listing are left out."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = objects.locate(folder)
        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                try:
                    with system.open_input_file(f"{base}/{path}") as file:
                        found.append(hashlib.file_digest(file, "sha256").hexdigest())
                except FileNotFoundError:
                    found.append(None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "sha256"])

    return files.mapInArrow(digest, f"{LISTED}, sha256 string").where("sha256 IS NOT NULL")


def follow_folder(spark: SparkSession, folder: str, workspace: str, taken_at: dt.datetime | None = None) -> None:
    """Take what is new in ``folder`` since the last call with this ``workspace``, then stop.

    Rows are stamped with ``taken_at`` (default: now). A batch that is run again after a failure replaces what
    it wrote; of the listings only the last two are kept.
    """
    stamp = F.current_timestamp() if taken_at is None else F.lit(taken_at)

    def take(listing: DataFrame, batch: int) -> None:
        session = listing.sparkSession
        now, before = (f"{workspace}/listings/slot={n % 2}" for n in (batch, batch + 1))
        listing.write.mode("overwrite").parquet(now)
        new = session.read.schema(LISTED).parquet(now)
        if batch:
            new = new.join(session.read.schema(LISTED).parquet(before), ["relative_path", "size", "last_modified"], "left_anti")
        spread = new.repartition(int(session.conf.get("spark.sql.shuffle.partitions")), "relative_path")
        with_digests(spread, folder).withColumn("taken_at", stamp).write.mode("overwrite").parquet(f"{workspace}/arrived/batch={batch}")

    spark.dataSource.register(FolderListing)
    stream = spark.readStream.format("folder_listing").option("path", folder).load()
    stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{workspace}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()


def read_arrivals(spark: SparkSession, workspace: str) -> DataFrame:
    """All files taken so far (relative_path, size, last_modified, sha256, taken_at, batch)."""
    return spark.read.schema(ARRIVED).parquet(f"{workspace}/arrived")
