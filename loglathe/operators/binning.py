"""Binning: route rows into named output folders, one or several bins per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The underscore keeps readers of the bins from taking this folder for data.
COUNTS = "_counts"


def tag_names(tags: Column) -> Column:
    """The names between ``<`` and ``>`` in a tag list such as ``<hive><pig>``."""
    return F.regexp_extract_all(tags, F.lit("<([^<>]*)>"), 1)


def tag_and_keyword_bins(tags: Column, body: Column, tag_bins: list[str], keywords: list[str]) -> Column:
    """Bin names: ``<t>-tag`` for each listed tag present (any case), ``<w>-post`` for each keyword in the body."""
    names = F.transform(tag_names(tags), lambda t: F.lower(t))
    parts = [F.when(F.array_contains(names, F.lit(t.lower())), F.lit(f"{t}-tag")) for t in tag_bins]
    parts += [F.when(F.lower(body).contains(F.lit(w.lower())), F.lit(f"{w}-post")) for w in keywords]
    return F.array_compact(F.array(*parts))


def write_binned(rows: DataFrame, bin_col: str, path: str) -> DataFrame:
    """Write ``rows`` into one folder per value of ``bin_col``, and read them back.

    Rows are gathered by bin, so the number of files follows the size of a bin; large bins are written by several tasks. The
    rows per bin, counted from what was written, lie beside the bins (:func:`bin_counts`).
    """
    spark = rows.sparkSession
    rows.hint("rebalance", F.col(bin_col)).write.mode("overwrite").partitionBy(bin_col).parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    written.groupBy(bin_col).agg(F.count("*").alias("records")).coalesce(1).write.parquet(f"{path}/{COUNTS}")
    return written


def bin_counts(spark: SparkSession, path: str) -> DataFrame:
    """The bins that :func:`write_binned` wrote under ``path`` and the ``records`` in each."""
    return spark.read.parquet(f"{path}/{COUNTS}")
