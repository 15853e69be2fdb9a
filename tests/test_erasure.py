"""Erasure of subscriber numbers; all lines and numbers are made up for these tests."""

from __future__ import annotations

import pytest

from loglathe.plans.erasure import LINE_TABLES, names_number, subscriber_erasure

HEADER = "Mon, 01 Jan 2024 10:05:00"


def test_lines_and_whole_records_go(spark, tmp_path):
    tables = {name: [("f", 1, "a,12,b")] for name in LINE_TABLES}
    tables["call_records"] = [("f", 1, "12"), ("f", 2, "x12y"), ("g", 1, "112;120;7"), ("g", 2, ""), ("g", 3, '"12"')]
    tables["radius_lines"] = [("f", 1, "early"), ("f", 2, HEADER), ("f", 3, "id = 12"), ("f", 4, ""), ("f", 5, HEADER),
                              ("f", 6, "id = 3"), ("g", 1, "id = 12"), ("g", 2, "more"), ("g", 3, HEADER), ("h", 1, "3")]
    for name, rows in tables.items():
        spark.createDataFrame(rows, "file_name string, line_no bigint, line string") \
            .write.parquet(f"{tmp_path}/in/{name}.parquet")
    out = f"{tmp_path}/out"
    report = {tuple(r) for r in subscriber_erasure(spark, f"{tmp_path}/in", out, ["12", "99"]).collect()}
    assert report == {(name, "f", 1, 0) for name in LINE_TABLES if name != "call_records"} | {
        ("call_records", "f", 2, 0), ("call_records", "g", 1, 2), ("radius_lines", "f", 3, 3), ("radius_lines", "g", 2, 1)}
    kept = [tuple(r) for r in spark.read.parquet(f"{out}/radius_lines.parquet").orderBy("file_name", "line_no").collect()]
    assert kept == [tables["radius_lines"][i] for i in (0, 4, 5, 8, 9)]


def test_numbers_must_be_digits(spark):
    for numbers in ([], [""], ["1|2"]):
        with pytest.raises(ValueError):
            names_number(None, numbers)
