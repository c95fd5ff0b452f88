"""Reading the warehouse tables and landing inputs stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("last_data_processed", T.LongType()),
    T.StructField("last_modified", T.StringType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("poll_time", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("md5", T.StringType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; Parquet scans prune columns and push filters."""
    return spark.read.parquet(table_path(base_dir, name))


def customer_records(spark, base_dir):
    return read_table(spark, base_dir, "customer_records")


def order_lines(spark, base_dir):
    return read_table(spark, base_dir, "order_lines")


def delivery_tasks(spark, base_dir):
    return read_table(spark, base_dir, "delivery_tasks")


def landing_lines(spark, base_dir):
    return read_table(spark, base_dir, "landing_lines")


def all_landing_lines(spark, base_dir):
    """The landing lines with those that reached the folder after them."""
    return read_table(spark, base_dir, "landing_lines").unionByName(read_table(spark, base_dir, "landing_growth"))


def ingest_ledger(spark, base_dir):
    return read_table(spark, base_dir, "ingest_ledger")


def file_snapshots(spark, base_dir):
    return read_table(spark, base_dir, "file_snapshots")
