"""Secondary index over access lines: field-equals-value lookups by full scan or
through the index, index build, fetch and incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglathe.operators import indexing
from loglathe.plans.common import output_or_scratch
from loglathe.sources.tables import read_table

SUBSCRIBER_FIELD = 3
PROBE_SUBSCRIBER = "9900000000000"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines")


def access_lookup_scan(spark: SparkSession, tables_dir: str, position: int = SUBSCRIBER_FIELD,
                       value: str = PROBE_SUBSCRIBER) -> DataFrame:
    """Distinct access lines whose CSV field at ``position`` equals ``value``, scanning everything."""
    return indexing.scan_lookup(_lines(spark, tables_dir), position, value)


def index_build_job(spark: SparkSession, input_dir: str, position: int, index_path: str) -> str:
    """Entry point: folder of text files, field position and index location."""
    return indexing.build_index(indexing.folder_files(spark, input_dir), position, index_path)


def access_index_build(spark: SparkSession, tables_dir: str, position: int = SUBSCRIBER_FIELD,
                       index_path: str | None = None) -> DataFrame:
    """Build the index of the field at ``position``; return its entries."""
    path = output_or_scratch(spark, index_path, "access_index")
    version = indexing.build_index(indexing.table_files(_lines(spark, tables_dir)), position, path)
    return spark.read.parquet(version + "/entries")


def access_index_fetch(spark: SparkSession, tables_dir: str, position: int = SUBSCRIBER_FIELD,
                       value: str = PROBE_SUBSCRIBER, index_path: str | None = None) -> DataFrame:
    """Files the index lists for ``value`` (building the index first when no path is given)."""
    if index_path is None:
        index_path = output_or_scratch(spark, None, "access_index")
        indexing.build_index(indexing.table_files(_lines(spark, tables_dir)), position, index_path)
    return indexing.fetch(spark, index_path, value)


def access_indexed_lookup(spark: SparkSession, root: str, position: int = SUBSCRIBER_FIELD,
                          value: str = PROBE_SUBSCRIBER, index_path: str | None = None) -> DataFrame:
    """The lookup in a folder of access files, opening only those that the index names or that changed since.

    Builds the index first when no path is given.
    """
    files = indexing.folder_files(spark, root)
    if index_path is None:
        index_path = output_or_scratch(spark, None, "access_index")
        indexing.build_index(files, position, index_path)
    result, _, _ = indexing.indexed_lookup(files, index_path, position, value)
    return result


def access_index_refresh(spark: SparkSession, root: str, index_path: str, position: int = SUBSCRIBER_FIELD) -> DataFrame:
    """Refresh a stored index against the access files now under ``root``; return the new entries."""
    version = indexing.refresh_index(indexing.folder_files(spark, root), index_path, position)
    return spark.read.parquet(version + "/entries")


# Reference SQL (DuckDB) for the lookups and the index contents.
_F = '("(?:[^"]|"")*"|[^",]*)'
_FIELD3 = f"""(CASE WHEN regexp_full_match(line, '{_F}(,{_F})*') AND regexp_full_match(line, '{_F},{_F},{_F},{_F}(,.*)?')
  THEN (CASE WHEN starts_with(regexp_extract(line, '^{_F},{_F},{_F},{_F}', 4), '"')
        THEN replace(regexp_extract(line, '^{_F},{_F},{_F},{_F}', 4)[2:-2], '""', '"')
        ELSE regexp_extract(line, '^{_F},{_F},{_F},{_F}', 4) END) END)"""

ACCESS_LOOKUP_SCAN_SQL = f"SELECT DISTINCT line FROM access_lines WHERE {_FIELD3} = '9900000000000'"
ACCESS_INDEXED_LOOKUP_SQL = ACCESS_LOOKUP_SCAN_SQL
ACCESS_INDEX_BUILD_SQL = f"""SELECT value, list_sort(list(DISTINCT file_name)) AS files
FROM (SELECT {_FIELD3} AS value, file_name FROM access_lines) WHERE value <> '' GROUP BY value"""
ACCESS_INDEX_REFRESH_SQL = ACCESS_INDEX_BUILD_SQL
ACCESS_INDEX_FETCH_SQL = f"SELECT DISTINCT file_name FROM access_lines WHERE {_FIELD3} = '9900000000000'"
