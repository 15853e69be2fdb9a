"""Landed tables: one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "file_name string, line_no bigint, line string"
ACCESS_LINE_SCHEMA = "file_name string, line_no bigint, file_mtime timestamp, line string"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
