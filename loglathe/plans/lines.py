"""Jobs over raw lines and folders of text files: key/value splitting, grep,
capped line reading, delimited records, path and age selection, first and
last lines, and the distinct-pattern log query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.text import full_match, split_literal
from loglathe.operators.filters import grep
from loglathe.operators.records import frame_records
from loglathe.sources import delimited, text_files
from loglathe.sources.tables import read_table


def split_key_value(lines: DataFrame, sep: str) -> DataFrame:
    """Split each line at the first ``sep``; no separator gives a null value."""
    parts = split_literal(F.col("line"), sep, 2)
    return lines.select("file_name", "line_no", F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))


def read_key_value(spark: SparkSession, tables_dir: str, sep: str = "=") -> DataFrame:
    """RADIUS log lines split at the first ``sep`` into untrimmed key and value."""
    return split_key_value(read_table(spark, tables_dir, "radius_lines"), sep)


def grep_lines(spark: SparkSession, tables_dir: str, regex: str = r".*,mms,.*") -> DataFrame:
    """Access lines that ``regex`` matches in full, duplicates kept."""
    return grep(read_table(spark, tables_dir, "access_lines"), "line", regex) \
        .select("file_name", "line_no", "line")


def read_lines_capped(spark: SparkSession, root: str, max_bytes: int = 160) -> DataFrame:
    """Lines of the plain or gzip files under ``root`` below ``max_bytes`` (newline included)."""
    return text_files.read_lines_capped(spark, root, max_bytes)


def read_pattern_records(spark: SparkSession, root: str, header_regex: str, max_bytes: int | None = None) -> DataFrame:
    """Header-delimited multi-line records of the files under ``root`` (see ``operators.records``)."""
    return frame_records(text_files.read_text_lines(spark, root), header_regex, max_bytes)


def read_delimited_records(spark: SparkSession, root: str, delimiter: str = "\n\n") -> DataFrame:
    """Records of the files under ``root`` cut at ``delimiter``, with byte offsets."""
    return delimited.read_delimited_records(spark, root, delimiter)


def scan_by_path(spark: SparkSession, root: str, regex: str) -> DataFrame:
    """All lines of the files whose whole relative path matches ``regex``; others are never opened."""
    return text_files.read_text_lines(spark, root, path_regex=regex)


def scan_by_age(spark: SparkSession, root: str, today: str, older_than: int | None = None,
                newer_than: int | None = None) -> DataFrame:
    """All lines of the files strictly older or newer than a number of days; others are never opened."""
    return text_files.read_text_lines(spark, root, older_than=older_than, newer_than=newer_than, today=today)


def file_first_last_lines(spark: SparkSession, root: str) -> DataFrame:
    """First non-empty line and last line of every file under ``root``."""
    return text_files.file_first_last(text_files.scan_files(spark, root))


def pattern_query(spark: SparkSession, root: str, path_regex: str = ".*", regex: str = ".*",
                  older_than: int | None = None, newer_than: int | None = None, today: str | None = None) -> DataFrame:
    """Distinct lines matching ``regex`` in full, from files passing the path and age filters."""
    rows = text_files.scan_files(spark, root, path_regex=path_regex, older_than=older_than,
                                 newer_than=newer_than, today=today)
    return rows.where(full_match(F.col("value"), regex)).select(F.col("value").alias("line")).distinct()


def pattern_query_job(spark: SparkSession, input_dir: str, output: str, path_regex: str = ".*",
                      age: str | None = None, regex: str = ".*", today: str | None = None) -> None:
    """Entry point: input, output, path pattern, age (``-N`` older, ``+N`` newer) and line pattern."""
    older = newer = None
    if age:
        n = int(age[1:])
        if age[0] == "-":
            older = n
        elif age[0] == "+":
            newer = n
        else:
            raise ValueError("age must look like -N (older than N days) or +N (newer)")
    pattern_query(spark, input_dir, path_regex, regex, older, newer, today) \
        .write.mode("overwrite").text(output)


# Reference SQL (DuckDB).
READ_KEY_VALUE_SQL = """SELECT file_name, line_no,
  CASE WHEN strpos(line, '=') > 0 THEN substr(line, 1, strpos(line, '=') - 1) ELSE line END AS key,
  CASE WHEN strpos(line, '=') > 0 THEN substr(line, strpos(line, '=') + 1) END AS value
FROM radius_lines"""

GREP_LINES_SQL = "SELECT file_name, line_no, line FROM access_lines WHERE regexp_full_match(line, '.*,mms,.*')"
