"""Erasure of subscribers from the telecom logs and the register on request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.operators.records import with_record_key
from loglathe.plans.common import output_or_scratch
from loglathe.plans.radius import HEADER_REGEX
from loglathe.sources.tables import read_table

LINE_TABLES = ["access_lines", "session_access_lines", "call_records", "sms_records", "subscribers"]
RECORD_TABLE = "radius_lines"


def names_number(line: Column, numbers: Sequence[str]) -> Column:
    """True when one of the numbers stands in the line as a whole run of digits."""
    if not numbers or not all(n.isascii() and n.isdigit() for n in numbers):
        raise ValueError("give one or more numbers made of digits")
    return line.rlike("(?<![0-9])(?:" + "|".join(numbers) + ")(?![0-9])")


def without_numbers(lines: DataFrame, numbers: Sequence[str], header_regex: str | None = None) -> DataFrame:
    """The lines that name none of the numbers; with a header pattern, whole records go with any of their lines."""
    if header_regex is None:
        return lines.where(~names_number(F.col("line"), numbers))
    keyed = with_record_key(lines, header_regex)
    erased = keyed.where(names_number(F.col("line"), numbers)).select("file_name", "_key").distinct()
    return keyed.join(erased, ["file_name", "_key"], "left_anti").select(*lines.columns)


def subscriber_erasure(spark: SparkSession, tables_dir: str, output: str | None = None,
                       numbers: Sequence[str] = ("9900000000000", "9900000000001")) -> DataFrame:
    """Write all six tables without the given subscribers to ``output``; report erased and kept lines per file.

    The written tables have the form of the input, in order of file and line. They are read back to make sure that
    no line names an erased number (an error otherwise) and to count what was kept.
    """
    path = output_or_scratch(spark, output, "erased")
    reports = []
    for name in [*LINE_TABLES, RECORD_TABLE]:
        lines = read_table(spark, tables_dir, name)
        without_numbers(lines, numbers, HEADER_REGEX if name == RECORD_TABLE else None) \
            .repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no") \
            .write.mode("overwrite").parquet(f"{path}/{name}.parquet")
        written = read_table(spark, path, name)
        if not written.where(names_number(F.col("line"), numbers)).isEmpty():
            raise RuntimeError(f"{name} still names an erased number")
        kept = F.col("kept").cast("bigint")
        counts = lines.select("file_name", F.lit(0).alias("kept")).unionByName(
            written.select("file_name", F.lit(1).alias("kept"))).groupBy("file_name").agg(
            (F.sum(1 - kept) - F.sum(kept)).alias("erased_lines"), F.sum(kept).alias("kept_lines"))
        reports.append(counts.where(F.col("erased_lines") > 0).select(F.lit(name).alias("source"), "*"))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report
