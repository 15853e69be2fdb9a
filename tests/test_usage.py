"""Usage reports and the delivery store, checked on small lines that are made up for these tests."""

from __future__ import annotations

import datetime as dt

from loglathe.plans import deliveries, usage

LINES = "file_name string, line_no bigint, line string"


def _line(stop: str, start: str, unit: str, host: str = "g1", sent: str = "10", got: str = "20", session: str = "s") -> str:
    return f"{stop},{start},10.0.0.1,{unit},{host},{sent},{got},apn,{session},P01"


def _write(spark, folder, **tables) -> str:
    for name, lines in tables.items():
        spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], LINES) \
            .write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_gaps_ignore_overlapping_and_nested_sessions(spark, tmp_path):
    tables = _write(spark, tmp_path, access_lines=[
        _line("20240110000000", "20240101000000", "1"), _line("20240102000000", "20240101120000", "1"),
        _line("20240112000001", "20240112000000", "1"), _line("20240112000001", "20240112000000", "1"),
        _line("20240101000000", "20240105000000", "1"), _line("20240301000000", "20240115000001", "1"),
        _line("20240101000000", "", "2"), _line("20240101000000", "20240101000000", "3")])
    day = 86400
    assert [tuple(r) for r in usage.access_session_gaps(spark, tables, 2 * day).orderBy("gap_start").collect()] == [
        ("1", dt.datetime(2024, 1, 12, 0, 0, 1), dt.datetime(2024, 1, 15, 0, 0, 1), 3 * day)]
    assert usage.access_session_gaps(spark, tables, 2 * day - 1).count() == 2
    assert usage.access_session_gaps(spark, tables, 0).count() == 2


def test_hourly_load_matches_counting_every_second(spark, tmp_path):
    spans = [("a", 3590, 3610, 21), ("a", 3600, 3600, 7), ("a", 3611, 11000, 50), ("b", 10, 10, 0), ("a", 3605, 3620, 5)]
    midnight = dt.datetime(2024, 2, 1)

    def text(second):
        return (midnight + dt.timedelta(seconds=second)).strftime("%Y%m%d%H%M%S")

    lines = [_line(text(to), text(begin), "1", host, str(size), "NA") for host, begin, to, size in spans]
    tables = _write(spark, tmp_path, access_lines=[*lines, lines[0], _line(text(1), text(2), "1"), "", "short,line"])
    want = {}
    for number, (host, begin, to, size) in enumerate(spans):
        for second in range(begin, to + 1):
            running, traffic = want.setdefault((host, second // 3600), ({}, []))
            running.setdefault(second, set()).add(number)
            traffic.append(size / (to - begin + 1))
    got = {(r.hostname, int((r.hour - midnight).total_seconds()) // 3600): r
           for r in usage.gateway_hourly_load(spark, tables).collect()}
    assert got.keys() == want.keys()
    for key, (running, traffic) in want.items():
        assert got[key].sessions == len(set().union(*running.values()))
        assert got[key].peak_sessions == max(map(len, running.values()))
        assert abs(got[key].traffic - sum(traffic)) < 1e-6


def test_monthly_usage_joins_data_and_calls(spark, tmp_path):
    call = "c1,07,20240131235959,1,5,60,cell"
    tables = _write(spark, tmp_path, subscribers=["msisdn,name,birth_date", "1,Old,1970-01-01", "1,New,1970-01-01"],
                    access_lines=[_line("20240131000000", "20240130000000", "1"), _line("20240131000000", "", "1", sent="NA"),
                                  _line("20240131000000", "", "1", sent="NA"), _line("", "20240101000000", "1")],
                    call_records=[call, call, "c2,x,20240201000000,2,5,3,cell", "c3,07,20240201000000,2,5,-3,cell",
                                  "c4,07,20240201000000,,5,3,cell", "c5,07,20240232000000,2,5,3,cell", ""])
    assert sorted(map(tuple, usage.subscriber_monthly_usage(spark, tables).collect())) == [
        ("202401", "1", "New", 2, 50, 1, 60), ("202402", "2", None, 0, 0, 1, 3)]


def test_sessions_missing_on_either_side_are_written(spark, tmp_path):
    def event(session, number, octets):
        return ["Mon, 01 Jan 2024 10:05:00", "\tAcct-Status-Type = Stop", f"\tAcct-Session-Id = {session}",
                f"\tCalling-Station-Id = {number}", f"\tAcct-Input-Octets = {octets}", "\tAcct-Output-Octets = x", ""]

    tables = _write(spark, tmp_path, radius_lines=[*event('"a 1"', "1", 5), *event("a1", "1", 9), *event("b", "", 3)],
                    session_access_lines=[_line("", "", "1", session=" a1 "), _line("", "", "1", session=" a1 "),
                                          _line("", "", "1", session="a1", sent=""), _line("", "", "7", session="b"),
                                          _line("", "", "7", session="")])
    out = str(tmp_path / "missing")
    rows = {tuple(r) for r in usage.radius_access_reconcile(spark, tables, out).collect()}
    assert rows == {("a1", "1", "matched", 2, 9, 50), ("b", None, "radius_only", 0, 3, 0), ("b", "7", "access_only", 1, 0, 30)}
    assert {tuple(r) for r in spark.read.parquet(out).collect()} == {r for r in rows if r[2] != "matched"}


def test_deliveries_load_in_any_order_and_again(spark, tmp_path):
    late = _line("20240101000000", "20240101000000", "1")
    other, undated = _line("20240102000000", "20240101000000", "1"), _line("", "20240101000000", "1")
    rows = [("b", 1, dt.datetime(2024, 1, 3), late), ("b", 2, dt.datetime(2024, 1, 3), late),
            ("b", 3, dt.datetime(2024, 1, 3), undated), ("a", 4, dt.datetime(2024, 1, 2), late),
            ("a", 5, dt.datetime(2024, 1, 2), other), ("a", 6, dt.datetime(2024, 1, 2), "no record")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, file_mtime timestamp, line string")

    def stored(store, *rounds):
        for names in rounds:
            deliveries.load_deliveries(lines.where(lines.file_name.isin(*names)), store)
        return sorted(map(tuple, deliveries.stored_records(spark, store).select(
            "file_name", "line_no", "stop_day", "deliveries", "line").collect()), key=str)

    whole = stored(str(tmp_path / "whole"), "ab")
    assert whole == [("a", 4, dt.date(2024, 1, 1), 3, late), ("a", 5, dt.date(2024, 1, 2), 1, other),
                     ("b", 3, None, 1, undated)]
    assert stored(str(tmp_path / "rounds"), "b", "a", "b") == whole
