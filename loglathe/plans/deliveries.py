"""A store of access records that holds each record once, under the day it stopped, however often
and however late the gateways deliver it.

Each load writes ``<store>/load=<n>/stop_day=<day>`` for the days it touches, merged with what the store held for
them. Readers take every day from its newest finished load, so an unfinished load is never seen and a rerun is
harmless. A record remembers the files that brought it; loading a (whole) file again therefore counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.plans.access import ACCESS_FIELDS, access_records
from loglathe.plans.common import output_or_scratch
from loglathe.sources.sinks import hadoop_fs
from loglathe.sources.tables import read_table

SOURCES = "array<struct<file_mtime:timestamp,file_name:string,line_no:bigint,copies:bigint>>"


def _loads(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    """The next load number, and the folder that holds each day (``stop_day=...``) now."""
    fs, root = hadoop_fs(spark, store)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    loads = {int(s.getPath().getName()[5:]): s.getPath() for s in (fs.listStatus(root) if fs.exists(root) else [])
             if s.getPath().getName().startswith("load=")}
    days = {}
    for _, folder in sorted(loads.items()):
        if fs.exists(path(folder, "_SUCCESS")):
            days |= {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(folder) if s.isDirectory()}
    return max(loads, default=-1) + 1, days


def _read(spark: SparkSession, store: str, folders: list[str]) -> DataFrame:
    return spark.read.option("basePath", store).parquet(*folders).withColumn("stop_day", F.col("stop_day").cast("date"))


def stored_records(spark: SparkSession, store: str) -> DataFrame:
    """All records of the store: typed fields, line text, kept delivery, ``deliveries`` and ``stop_day``."""
    folders = sorted(_loads(spark, store)[1].values())
    if not folders:
        raise FileNotFoundError(f"no finished load under {store}")
    return _read(spark, store, folders).drop("load")


def load_deliveries(lines: DataFrame, store: str) -> None:
    """Merge delivered access lines into the store; only the stop days that they touch are written anew."""
    spark = lines.sparkSession
    records = access_records(lines, extra=["file_mtime"])
    number, held = _loads(spark, store)
    sources = records.groupBy("line", "file_name").agg(
        F.min("file_mtime").alias("file_mtime"), F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies"))
    if held:
        touched = {f"stop_day={r[0] or '__HIVE_DEFAULT_PARTITION__'}"
                   for r in records.select(F.to_date("stop_time").cast("string")).distinct().collect()}
        if folders := sorted(held[day] for day in touched & held.keys()):
            before = _read(spark, store, folders).select("line", F.inline("sources"))
            sources = sources.unionByName(before).groupBy("line", "file_name").agg(
                F.min("file_mtime").alias("file_mtime"), F.min("line_no").alias("line_no"), F.max("copies").alias("copies"))
    merged = sources.groupBy("line").agg(
        F.sort_array(F.collect_list(F.struct("file_mtime", "file_name", "line_no", "copies"))).alias("sources"),
        F.sum("copies").alias("deliveries")).select(
        "line", "sources", "deliveries", *[F.col("sources")[0][c].alias(c) for c in ("file_mtime", "file_name", "line_no")])
    typed = access_records(merged, extra=["file_mtime", "sources", "deliveries"])
    typed.withColumn("stop_day", F.to_date("stop_time")).hint("rebalance", "stop_day") \
        .write.partitionBy("stop_day").parquet(f"{store.rstrip('/')}/load={number}")


def access_store_by_stop_day(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load all access lines into the store; per record its kept delivery, stop day, deliveries and days of delay."""
    path = output_or_scratch(spark, store, "access_store")
    load_deliveries(read_table(spark, tables_dir, "access_lines"), path)
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("file_mtime") / F.lit(86400)).cast("int"))
    return stored_records(spark, path).select("file_name", "line_no", "stop_day", "deliveries",
                                              F.date_diff(arrived, "stop_day").alias("days_late"))
