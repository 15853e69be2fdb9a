"""A secondary index from field values to the files that hold them.

The index lives in versioned folders ``<index>/v=<n>/`` holding ``entries`` (``value``, ``files``: sorted distinct file
names, stored in order of ``value`` so that a fetch reads little) and ``files`` (name, modification time, line count and,
for files in a folder, size). A version counts once both parts committed; readers always take the highest committed
version, so a build or refresh in progress (or one that failed) is never visible.

Lookups open only the files the index lists for the value, plus files that are new or changed since the index was built,
so the answer always equals a full scan of the current data. What files there are and how they changed comes
from a :class:`LineFiles`: a folder of text files, whose listing tells it without opening any, or a table of lines.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.csv import csv_fields
from loglathe.session import checkpoint_root
from loglathe.sources.sinks import hadoop_fs
from loglathe.sources.text_files import list_files, scan_files

MAX_LISTED_FILES = 100_000
log = logging.getLogger("loglathe.indexing")


@dataclass(frozen=True)
class LineFiles:
    """Files of lines: their current ``state`` (one row per ``file_name``) and how to ``read`` some or all (None) of them."""

    state: DataFrame
    read: Callable[[list[str] | None], DataFrame]


def folder_files(spark: SparkSession, root: str) -> LineFiles:
    """The text files under ``root``; files not asked for are never opened."""
    return LineFiles(list_files(spark, root), lambda names: scan_files(spark, root, names=names).select(
        "file_name", F.col("value").alias("line")))


def table_files(lines: DataFrame) -> LineFiles:
    """A table of (file_name, file_mtime, line); a list of files becomes a filter that the scan can use to skip data."""
    return LineFiles(file_stats(lines), lambda names: lines if names is None else lines.where(F.col("file_name").isin(names)))


def field_at(line: Column, position: int) -> Column:
    """The CSV field at ``position`` (0-based) of a line; null when unparsable or too short."""
    return F.get(csv_fields(line), position)


def scan_lookup(lines: DataFrame, position: int, value: str) -> DataFrame:
    """Distinct line texts whose field at ``position`` equals ``value``, by a full scan."""
    return lines.where(field_at(F.col("line"), position) == F.lit(value)).select("line").distinct()


def index_entries(lines: DataFrame, position: int) -> DataFrame:
    """Distinct (value, file_name) for every non-empty field value at ``position``."""
    v = field_at(F.col("line"), position)
    return lines.select(v.alias("value"), "file_name").where(F.col("value") != F.lit("")).distinct()


def file_stats(lines: DataFrame) -> DataFrame:
    """(file_name, file_mtime, line_count) of every file; reads no line text."""
    return lines.groupBy("file_name").agg(F.max("file_mtime").alias("file_mtime"),
                                          F.count(F.lit(1)).alias("line_count"))


def _grouped(entries: DataFrame) -> DataFrame:
    by_value = entries.repartitionByRange("value").groupBy("value")
    return by_value.agg(F.sort_array(F.collect_set("file_name")).alias("files")).sortWithinPartitions("value")


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, root = hadoop_fs(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            done = all(fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), f"{part}/_SUCCESS"))
                       for part in ("entries", "files"))
            if done:
                out.append(int(name[2:]))
    return sorted(out)


def _write_version(spark: SparkSession, path: str, entries: DataFrame, files: DataFrame) -> str:
    fs, root = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    existing = _versions(spark, path)
    n = existing[-1] + 1 if existing else 0
    while fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"v={n}")):
        n += 1
    target = f"{path.rstrip('/')}/v={n}"
    files.write.mode("errorifexists").parquet(target + "/files")
    entries.write.mode("errorifexists").parquet(target + "/entries")
    return target


def current_version(spark: SparkSession, path: str) -> str:
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed index under {path}")
    return f"{path.rstrip('/')}/v={versions[-1]}"


def _counted(files: LineFiles, state: DataFrame, names: list[str] | None) -> DataFrame:
    """``state`` with the ``line_count`` of each file, where it has none yet."""
    if "line_count" in state.columns:
        return state
    counts = files.read(names).groupBy("file_name").agg(F.count("*").alias("line_count"))
    return state.join(counts, "file_name", "left").fillna(0, ["line_count"])


def build_index(files: LineFiles, position: int, index_path: str) -> str:
    """Index every non-empty value at ``position``; the new version replaces the old one for readers."""
    spark = files.state.sparkSession
    entries = _grouped(index_entries(files.read(None), position))
    return _write_version(spark, index_path, entries, _counted(files, files.state, None))


def read_index(spark: SparkSession, index_path: str) -> tuple[DataFrame, DataFrame]:
    v = current_version(spark, index_path)
    return spark.read.parquet(v + "/entries"), spark.read.parquet(v + "/files")


def fetch(spark: SparkSession, index_path: str, value: str) -> DataFrame:
    """Distinct files the index lists for ``value``; none when the value is absent."""
    entries, _ = read_index(spark, index_path)
    return entries.where(F.col("value") == F.lit(value)).select(F.explode("files").alias("file_name")).distinct()


def stale_files(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Files that are new, or of which anything known differs from what is stored."""
    return current.join(stored, current.columns, "left_anti")


def short_list(names: DataFrame) -> list[str] | None:
    """The ``file_name`` of each row, or None if there are more than ``MAX_LISTED_FILES``."""
    found = [r[0] for r in names.select("file_name").limit(MAX_LISTED_FILES + 1).collect()]
    return found if len(found) <= MAX_LISTED_FILES else None


def indexed_lookup(files: LineFiles, index_path: str, position: int, value: str) -> tuple[DataFrame, int, int]:
    """The :func:`scan_lookup` answer from the listed, new and changed files alone.

    Returns the result and the number of files read out of the files that exist. Only file names reach the driver. An
    empty value, which is not indexed, is a full scan, and so is a value in more than ``MAX_LISTED_FILES`` files.
    """
    total, names = files.state.count(), None
    if value != "":
        entries, stored = read_index(files.state.sparkSession, index_path)
        listed = entries.where(F.col("value") == value).select(F.explode("files").alias("file_name"), F.lit(True).alias("listed"))
        known = stored.select(*files.state.columns, F.lit(True).alias("known"))
        marked = files.state.join(known, files.state.columns, "left").join(listed, "file_name", "left")
        names = short_list(marked.where("listed or known is null"))
    read = total if names is None else len(names)
    log.info("indexed lookup reads %d of %d files", read, total)
    return scan_lookup(files.read(names), position, value), read, total


def refresh_index(files: LineFiles, index_path: str, position: int) -> str:
    """Bring the index up to date by rescanning only new and changed files.

    Entries of removed or changed files are dropped, those of new and changed files are added, what is known of
    each file is updated, and the result is written as a new version.
    """
    spark = files.state.sparkSession
    entries, stored = read_index(spark, index_path)
    checkpoint_root(spark)
    current = files.state.checkpoint()
    fresh = stale_files(current, stored).checkpoint()
    gone = stored.join(current.select("file_name"), "file_name", "left_anti").select("file_name")
    drop = fresh.select("file_name").unionByName(gone)
    kept = entries.select("value", F.explode("files").alias("file_name")).join(drop, "file_name", "left_anti")
    names = short_list(fresh)
    rescanned = files.read(names)
    if names is None:
        rescanned = rescanned.join(fresh.select("file_name"), "file_name", "left_semi")
    all_entries = kept.select("value", "file_name").unionByName(index_entries(rescanned, position))
    now = stored.join(drop, "file_name", "left_anti").unionByName(_counted(files, fresh, names))
    return _write_version(spark, index_path, _grouped(all_entries), now)
