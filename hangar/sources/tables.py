"""Readers for the input tables, with the schemas the jobs rely on.

Each table lives as Parquet under a root folder (``{root}/{name}.parquet``). Readers select
only the columns a job needs so that the scan's ReadSchema stays narrow; the large
``content`` column of the stage is read only by the jobs that open files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Database of the tables that jobs declare over their own folders.
LAKE_DATABASE = "hangar_lake"

STAGE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("relative_path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("removed_at", T.TimestampType()),
    ]
)

STAGE_SCHEMA = T.StructType(
    STAGE_LISTING_SCHEMA.fields + [T.StructField("content", T.BinaryType())]
)

JSON_FEED_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

MEDIA_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("relative_path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("etag", T.StringType()),
    ]
)

FLIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("fl_date", T.DateType()),
        T.StructField("op_carrier", T.StringType()),
        T.StructField("op_carrier_fl_num", T.IntegerType()),
        T.StructField("tail_num", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("crs_dep_time", T.IntegerType()),
        T.StructField("dep_time", T.IntegerType()),
        T.StructField("dep_delay", T.DoubleType()),
        T.StructField("crs_arr_time", T.IntegerType()),
        T.StructField("arr_time", T.IntegerType()),
        T.StructField("arr_delay", T.DoubleType()),
        T.StructField("cancelled", T.DoubleType()),
        T.StructField("cancellation_code", T.StringType()),
        T.StructField("diverted", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("carrier_delay", T.DoubleType()),
        T.StructField("weather_delay", T.DoubleType()),
        T.StructField("nas_delay", T.DoubleType()),
        T.StructField("security_delay", T.DoubleType()),
        T.StructField("late_aircraft_delay", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("month", T.IntegerType()),
    ]
)

TASK_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("scheduled_time", T.TimestampType()),
        T.StructField("query_start_time", T.TimestampType()),
        T.StructField("completed_time", T.TimestampType()),
        T.StructField("attempt_number", T.IntegerType()),
        T.StructField("graph_run_id", T.LongType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``."""
    return spark.read.parquet(table_path(root, name))


def stage_listing(spark: SparkSession, root: str) -> DataFrame:
    """The PDF stage's directory history without file bytes."""
    return read_table(spark, root, "staged_files").select(*STAGE_LISTING_SCHEMA.fieldNames())


def stage_files(spark: SparkSession, root: str) -> DataFrame:
    """The PDF stage's directory history with file bytes."""
    return read_table(spark, root, "staged_files").select(*STAGE_SCHEMA.fieldNames())


def media_listing(spark: SparkSession, root: str) -> DataFrame:
    """The media stage's directory history."""
    return read_table(spark, root, "media_listing").select(*MEDIA_LISTING_SCHEMA.fieldNames())


def flights(spark: SparkSession, root: str) -> DataFrame:
    """The on-time flight table."""
    return read_table(spark, root, "flights").select(*FLIGHTS_SCHEMA.fieldNames())


def locations(spark: SparkSession, root: str) -> DataFrame:
    """Airport locations."""
    return read_table(spark, root, "locations")


def master_json(spark: SparkSession, root: str) -> DataFrame:
    """Master record JSON lines."""
    return read_table(spark, root, "damage_report_json").select(*JSON_FEED_SCHEMA.fieldNames())


def txn_json(spark: SparkSession, root: str) -> DataFrame:
    """Transaction record JSON lines."""
    return read_table(spark, root, "damage_txn_json").select(*JSON_FEED_SCHEMA.fieldNames())


def task_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run history of the scheduled steps."""
    return read_table(spark, root, "task_runs").select(*TASK_RUNS_SCHEMA.fieldNames())


def register_partitioned(spark: SparkSession, database: str, database_location: str, table: str,
                         path: str, schema: T.StructType, partition_keys: list[str]) -> str:
    """Declare Parquet folders at ``path`` as a partitioned catalog table and record its
    partitions, so that queries filtering on the keys list only the matching folders.

    Returns the qualified table name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{database_location}'")
    name = f"{database}.{table}"
    data_cols = [f for f in schema.fields if f.name not in partition_keys]
    key_cols = [schema[k] for k in partition_keys]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + key_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({', '.join(partition_keys)}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name
