"""Text files as DataFrames, with file names and line numbers.

Spark's text scan splits large files across tasks and does not number lines. Numbers are rebuilt here without
putting a file into one task: ``_metadata.file_block_start`` identifies the split a row came from and
``monotonically_increasing_id`` orders rows inside it (rows of one split are contiguous in one partition). A first
pass counts the lines of every split. Its result has about one row per 128 MB of input; up to ``BROADCAST_SPLITS`` rows
of it are sent to all tasks, so the text itself is not shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglathe.functions.text import full_match
from loglathe.session import checkpoint_root

# At about 150 bytes a row, the table of splits then takes some 150 MB of an executor.
BROADCAST_SPLITS = 1_000_000
# Up to so many files are named to the reader one by one; for more, listing the folder is faster.
FEW_FILES = 32
# Characters that the reader takes as patterns in a path.
GLOB_MARK = re.compile(r"[\\{}\[\]*?]")
_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"


def qualified_root(spark: SparkSession, path: str) -> str:
    """The path part (no scheme or authority) of a folder's qualified URI, ending in ``/``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/") + "/"


def relative_name(spark: SparkSession, root: str) -> Column:
    """The scanned file's path relative to ``root``."""
    prefix = qualified_root(spark, root)
    encoded = F.replace(F.regexp_replace(F.col("_metadata.file_path"), _SCHEME, ""), F.lit("+"), F.lit("%2B"))
    path = F.url_decode(encoded)
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def scan_files(spark: SparkSession, root: str, path_regex: str | None = None,
               older_than: int | None = None, newer_than: int | None = None,
               today=None, line_sep: str = "\n", names: list[str] | None = None) -> DataFrame:
    """Text rows of the files under ``root`` that pass the path and age filters; only the files ``names``, if given.

    The filters reference only file metadata, so Spark prunes files before it
    opens them. Columns: ``file_name`` (relative to ``root``), ``file_size``, ``split_start``,
    ``row_id`` (increasing within a split), ``value``.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", line_sep)
    name = relative_name(spark, root)
    if names and len(names) <= FEW_FILES:
        df = reader.text([f"{root.rstrip('/')}/{GLOB_MARK.sub(r'\\\g<0>', file)}" for file in names])
    else:
        df = reader.text(root)
        if names is not None:
            df = df.where(name.isin(names))
    if path_regex is not None:
        df = df.where(full_match(name, path_regex))
    if older_than is not None or newer_than is not None:
        df = df.where(age_filter(F.col("_metadata.file_modification_time"), today, older_than, newer_than))
    return df.select(name.alias("file_name"), F.col("_metadata.file_size").alias("file_size"),
                     F.col("_metadata.file_block_start").alias("split_start"),
                     F.monotonically_increasing_id().alias("row_id"),
                     F.col("value"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``(file_name, file_mtime, file_size)`` of every file under ``root``; opens none."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return listing.select(relative_name(spark, root).alias("file_name"), F.col("modificationTime").alias("file_mtime"),
                          F.col("length").alias("file_size"))


def age_filter(mtime: Column, today, older_than: int | None, newer_than: int | None) -> Column:
    """Age in whole UTC days between ``today`` and the file time, strictly compared."""
    if today is None:
        today_col = F.current_date()
    else:
        today_col = F.lit(str(today)).cast("date")
    today_days = F.datediff(today_col, F.lit("1970-01-01").cast("date"))
    age = today_days - F.floor(F.unix_seconds(mtime) / F.lit(86400))
    cond = F.lit(True)
    if older_than is not None:
        cond = cond & (age > F.lit(older_than))
    if newer_than is not None:
        cond = cond & (age < F.lit(newer_than))
    return cond


def join_splits(rows: DataFrame, splits: DataFrame, most: int = BROADCAST_SPLITS) -> DataFrame:
    """``rows`` with the columns of ``splits``, one row per (file_name, split_start); up to ``most`` are broadcast."""
    side = F.broadcast(splits) if splits.count() <= most else splits
    return rows.join(side, ["file_name", "split_start"])


def number_lines(rows: DataFrame) -> DataFrame:
    """Add ``line_no`` (1-based, in file order) to rows from :func:`scan_files`; counts the lines when called."""
    checkpoint_root(rows.sparkSession)
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("file_name", "split_start").agg(F.count("*").alias("lines"), F.min("row_id").alias("first_id"))
              .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines").checkpoint())
    return join_splits(rows, starts).select(
        "file_name", (F.col("before") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        F.col("value").alias("line"))


def read_text_lines(spark: SparkSession, root: str, **filters) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the files under ``root``."""
    return number_lines(scan_files(spark, root, **filters))


def read_lines_capped(spark: SparkSession, root: str, max_bytes: int | None = None, **filters) -> DataFrame:
    """Lines of plain or gzip files, skipping any line whose bytes plus its newline reach ``max_bytes``.

    A long line is dropped whole, never cut.
    """
    lines = read_text_lines(spark, root, **filters)
    if max_bytes is not None:
        lines = lines.where(F.octet_length("line") + 1 < F.lit(max_bytes))
    return lines


def file_first_last(rows: DataFrame) -> DataFrame:
    """First non-empty line and last line of every file, from :func:`scan_files` rows.

    Ordering is by (split, row) inside each file, so no line numbers are needed
    and the work is one partial aggregation.
    """
    pos = F.struct("split_start", "row_id")
    return rows.groupBy("file_name").agg(
        F.min(F.when(F.col("value") != F.lit(""), F.struct(pos.alias("p"), F.col("value").alias("v")))).alias("first"),
        F.max(F.struct(pos.alias("p"), F.col("value").alias("v"))).alias("last"),
    ).select("file_name", F.col("first.v").alias("first_line"), F.col("last.v").alias("last_line"))
