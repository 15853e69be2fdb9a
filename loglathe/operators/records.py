"""Multi-line records framed out of numbered lines at header lines.

A header line ends the record before it and is dropped; the lines after it, up to the next header or the end of
the file, form one record (lines before a file's first header form one too).

Tables of lines are stored nearly in file order, so a task sees long stretches of consecutive lines and frames the
records inside a stretch by itself. Only the pieces at the edges of stretches are shuffled and joined. Rows in any other
order give the same records, with more edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglathe.functions.text import full_match

DEFAULT_BLOCK_LINES = 1 << 20
PIECE = "file_name string, line_no long, lines long, bytes long, headed boolean, record string"


def with_record_key(lines: DataFrame, header_regex: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """``lines`` with ``_hdr``, true on headers, and ``_key``, the number of the last header so far in the file or 0.

    Lines are cut into blocks of ``block_lines`` numbers, so a large file is not numbered by one task; a small table
    carries the last header of all earlier blocks into each block.
    """
    marked = lines.select("*", full_match(F.col("line"), header_regex).alias("_hdr"),
                          F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("bigint").alias("_blk"))
    header_no = F.when(F.col("_hdr"), F.col("line_no"))
    blocks = marked.groupBy("file_name", "_blk").agg(F.max(header_no).alias("_blk_hdr"))
    earlier = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("file_name", "_blk", F.max("_blk_hdr").over(earlier).alias("_carry"))
    running = Window.partitionBy("file_name", "_blk").orderBy("line_no") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.join(carry, ["file_name", "_blk"]) \
        .withColumn("_key", F.coalesce(F.max(header_no).over(running), F.col("_carry"), F.lit(0)))


def _pieces(rows: pa.Table, last: bool) -> tuple[pa.Table, np.ndarray, int]:
    """Cut rows of (file_name, line_no, line, header) before every header and wherever lines are not consecutive.

    Returns the pieces, which of them are whole records, and the row at which the last piece starts. Unless these are the
    ``last`` rows, that piece may go on and is left out.
    """
    names, numbers = rows["file_name"].combine_chunks(), rows["line_no"].to_numpy()
    header = rows["header"].to_numpy()
    breaks = np.ones(len(numbers), bool)
    breaks[1:] = (numbers[1:] != numbers[:-1] + 1) | pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(breaks | header)
    ends = np.append(starts[1:], len(numbers))
    headed = header[starts] | (numbers[starts] == 1)
    whole = headed & np.append(~breaks[starts[1:]], False)
    count = len(starts) if last else len(starts) - 1

    lines = rows["line"].combine_chunks().filter(pa.array(~header))
    firsts = starts + header[starts]
    offsets = np.concatenate([[0], np.cumsum(ends - firsts)]).astype(np.int32)
    size = np.concatenate([[0], np.cumsum(pc.binary_length(lines).to_numpy(zero_copy_only=False) + 1)])
    pieces = pa.table({
        "file_name": names.take(pa.array(starts)), "line_no": numbers[starts] + header[starts], "lines": ends - firsts,
        "bytes": size[offsets[1:]] - size[offsets[:-1]], "headed": headed,
        "record": pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), lines), "\n")})
    return pieces.slice(0, count), whole[:count], int(starts[-1])


def _framed(lines: DataFrame, header_regex: str, max_bytes: int | None, whole: bool) -> DataFrame:
    """The records that lie inside one stretch of lines, or else all other pieces; ``bytes`` counts newlines too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([batch])
                rows = rows if rest is None else pa.concat_tables([rest, rows])
                pieces, complete, start = _pieces(rows, last=False)
                yield from wanted(pieces, complete)
                rest = rows.slice(start)
        if rest is not None:
            yield from wanted(*_pieces(rest, last=True)[:2])

    def wanted(pieces: pa.Table, complete: np.ndarray) -> list[pa.RecordBatch]:
        fits = np.ones(len(complete), bool) if max_bytes is None else pieces["bytes"].to_numpy() <= max_bytes + 1
        if whole:
            return pieces.filter(pa.array(complete & fits)).to_batches()
        record = pc.if_else(pa.array(fits), pieces["record"], pa.scalar(None, pa.string()))
        return pieces.set_column(5, "record", record).filter(pa.array(~complete)).to_batches()

    header = full_match(F.col("line"), header_regex)
    return lines.select("file_name", F.col("line_no").cast("long"), "line", header.alias("header")).mapInArrow(cut, PIECE)


def frame_records(lines: DataFrame, header_regex: str, max_bytes: int | None = None) -> DataFrame:
    """``(file_name, line_no, record)``: one row per non-empty record, keyed by its first line.

    ``record`` is the record's lines joined with ``\\n``. Records longer than ``max_bytes`` UTF-8 bytes are skipped
    whole; their text is given up before any pieces are joined.
    """
    whole = _framed(lines, header_regex, max_bytes, whole=True)
    so_far = Window.partitionBy("file_name").orderBy("line_no", F.desc("headed")).rowsBetween(Window.unboundedPreceding, 0)
    edges = _framed(lines, header_regex, max_bytes, whole=False).withColumn(
        "number", F.sum(F.col("headed").cast("long")).over(so_far))
    piece = F.when(F.col("lines") > 0, F.struct("line_no", "record"))
    joined = edges.groupBy("file_name", "number").agg(
        F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"), F.array_sort(F.collect_list(piece)).alias("pieces"))
    if max_bytes is not None:
        joined = joined.where(F.col("bytes") <= max_bytes + 1)
    records = joined.where("lines > 0").select(
        "file_name", F.col("pieces")[0]["line_no"].alias("line_no"), F.array_join("pieces.record", "\n").alias("record"))
    return whole.where("lines > 0").select("file_name", "line_no", "record").unionByName(records)
