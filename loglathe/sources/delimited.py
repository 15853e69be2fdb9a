"""Text files cut into records at a literal delimiter, with the byte offset of every record.

Where a delimiter such as an empty line can overlap itself, the cuts inside a run of newlines depend on where the run
began, possibly in an earlier split. Files are therefore read in lines ending with the delimiter's last character, whose
bounds depend on nothing before them. A task cuts its split from the first delimiter that no other one can overlap.
The text before that and after the last cut is put together with its neighbours and cut once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loglathe.session import checkpoint_root
from loglathe.sources.text_files import join_splits, scan_files

# File name endings that the text reader decompresses.
COMPRESSED = r"(?i)\.(gz|deflate|bz2|snappy|lz4|zst|zstd)\z"
EDGE = pa.schema([("file_name", pa.string()), ("split_start", pa.int64()), ("file_size", pa.int64()),
                  ("opens", pa.bool_()), ("offset", pa.int64()), ("text", pa.binary()), ("size", pa.int64())])
RECORD = pa.schema([("file_name", pa.string()), ("split_start", pa.int64()), ("offset", pa.int64()), ("record", pa.string())])


def first_sure_cut(text: bytes, delimiter: bytes) -> int:
    """The end of the first delimiter that no delimiter overlaps from before, even one that began before ``text``; or -1."""
    last, at = -1, text.find(delimiter)
    while at >= 0 and at - last < len(delimiter):
        last, at = at, text.find(delimiter, at + 1)
    return at + len(delimiter) if at >= 0 else -1


def cut(text: bytes, delimiter: bytes, offset: int) -> tuple[list[bytes], np.ndarray]:
    """The pieces between delimiters, the rest after the last one included, and where they start."""
    pieces = text.split(delimiter)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + len(delimiter)
    return pieces, offset + np.cumsum(sizes) - sizes


def _cut_splits(rows: DataFrame, delimiter: bytes, end: bytes, edges: bool) -> DataFrame:
    """The whole records inside each split, or else its edges: the text up to the first sure cut and after the last one.

    ``end`` is what ends each row in the file. The last edge of a split has its ``size`` and lacks its last ``end``.
    """

    def edge(*values) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(EDGE.names, values, strict=True))], EDGE)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, size, offset, text, sure = None, 0, 0, b"", False
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(3)] + [batch.column(3).cast(pa.binary()).to_pylist()]
            for key, part in groupby(zip(*columns, strict=True), key=itemgetter(0, 1, 2)):
                lines = end.join([row[3] for row in part])
                if key == split:
                    text, size = text + end + lines, size + len(end) + len(lines)
                else:
                    if split:
                        yield edge(*split, sure, offset, text, size + len(end))
                    split, size, offset, text, sure = key, len(lines), 0, lines, key[1] == 0
                if not sure and (first := first_sure_cut(text, delimiter)) >= 0:
                    yield edge(*split, False, 0, text[:first], 0)
                    offset, text, sure = first, text[first:], True
                if sure:
                    records, starts = cut(text, delimiter, offset)
                    offset, text = int(starts[-1]), records.pop()
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(split[0], len(records)), pa.repeat(split[1], len(records)), pa.array(starts[:-1]),
                         pa.array(records, pa.binary()).cast(pa.string())], schema=RECORD)
        if split:
            yield edge(*split, sure, offset, text, size + len(end))

    kind = EDGE if edges else RECORD

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (piece for piece in pieces(batches) if piece.schema == kind and piece.num_rows)

    return rows.select("file_name", "split_start", "file_size", "value").mapInArrow(wanted, from_arrow_schema(kind))


def read_delimited_records(spark: SparkSession, root: str, delimiter: str, **filters) -> DataFrame:
    """Records cut at a literal delimiter, from left to right, with the byte offset of each record's first byte.

    A record may span lines. Two adjacent delimiters give an empty record; a delimiter at the very end of a file does
    not. How files are split does not matter. Columns: ``file_name``, ``offset`` (in the decompressed text), ``record``.

    The size of a file tells whether it ends with the delimiter's last character, which the reader takes off. A
    compressed file is taken to do so if that is a newline or completes a delimiter.
    """
    checkpoint_root(spark)
    mark, end = delimiter.encode(), delimiter[-1].encode()

    @F.pandas_udf("array<struct<offset:long,record:string>>")
    def cut_between(texts: pd.Series, offsets: pd.Series, unsure: pd.Series) -> pd.Series:
        out = []
        for text, offset, open_end in zip(texts, offsets, unsure, strict=True):
            pieces, starts = cut(text + end if open_end and (text + end).endswith(mark) else text, mark, offset)
            found = [{"offset": x, "record": piece.decode()} for piece, x in zip(pieces, starts.tolist(), strict=True)]
            out.append(found if pieces[-1] else found[:-1])
        return pd.Series(out)

    rows = scan_files(spark, root, line_sep=delimiter[-1], **filters)
    edges = _cut_splits(rows, mark, end, edges=True).checkpoint()
    order = Window.partitionBy("file_name").orderBy("split_start", "opens")
    total, last = F.sum("size").over(Window.partitionBy("file_name")), F.lead("size").over(order).isNull()
    unended = F.when(F.col("file_name").rlike(COMPRESSED), F.lit(end != b"\n")).otherwise(total > F.col("file_size"))
    placed = edges.select(
        "*", F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum(F.col("opens").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("number"),
        (last & unended).alias("unended"))
    text = F.when((F.col("size") > 0) & ~F.col("unended"), F.concat("text", F.lit(bytearray(end)))).otherwise(F.col("text"))
    joined = placed.groupBy("file_name", "number").agg(
        F.array_sort(F.collect_list(F.struct("split_start", "opens", text.alias("text")))).alias("texts"),
        F.min(F.col("before") + F.col("offset")).alias("offset"), F.max("unended").alias("unended"))
    whole = F.aggregate("texts", F.lit(bytearray()), lambda so_far, part: F.concat(so_far, part["text"]))
    unsure = F.col("unended") & F.col("file_name").rlike(COMPRESSED)
    between = joined.select("file_name", F.inline(cut_between(whole, "offset", unsure)))

    splits = placed.where("size > 0").select("file_name", "split_start", "before")
    inside = join_splits(_cut_splits(rows, mark, end, edges=False), splits)
    return inside.select("file_name", (F.col("before") + F.col("offset")).alias("offset"), "record").unionByName(between)
