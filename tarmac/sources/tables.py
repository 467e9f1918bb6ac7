"""Reading the raw tables of a deployment.

A *table folder* holds one Parquet dataset per raw table, named
``<table>.parquet`` (a file or a directory of part files, possibly partitioned
by ``date``).  Each reader selects only what its callers need, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("flight_snapshots", "weather_reports", "weather_backfill", "position_states", "feed_payloads")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of a table folder."""
    return spark.read.parquet(table_path(root, name))


def flight_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_snapshots")


def weather_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_reports")


def weather_backfill(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_backfill")


def position_states(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "position_states")


def feed_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_payloads")
