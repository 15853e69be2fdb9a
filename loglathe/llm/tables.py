"""Reading the corpus tables and cutting a plan at a table in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.session import scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared scratch folder and read back.

    Later reads neither repeat the work nor depend on the executor that did it.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with at most ``most`` bytes of text, or one row."""
    for batch in batches:
        sizes = batch.column(column).fill_null("").cast(pa.large_string())
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        first = 0
        while first < len(sizes):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def others(docs: DataFrame, *made: str) -> list[Column]:
    """The columns of ``docs`` inside the struct ``doc``, without those that ``made`` replaces."""
    taken = {name.lower() for name in made}
    return [F.col("doc").getField(name).alias(name) for name in docs.columns if name.lower() not in taken]
