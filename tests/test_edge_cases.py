"""Small hand-built inputs for the tricky semantics of each operator."""

import math
import random
import statistics

from pyspark.sql import functions as F

from loglathe.functions.text import comma_tokens
from loglathe.operators.joins import equi_join
from loglathe.operators.records import frame_records
from loglathe.plans import access, forum, radius, telecom
from loglathe.plans.lines import split_key_value

from tests.plan_tools import exchanged_rows


def lines_df(spark, rows, name="f"):
    return spark.createDataFrame([(name, i + 1, r) for i, r in enumerate(rows)],
                                 "file_name string, line_no bigint, line string")


def test_sms_records_by_status(spark, tmp_path):
    # Made-up message records with invented numbers: id; type (1 = SMS); two parties; status.
    lines = ["17;1;555010001;555010002;3", "17;1;555010001;555010002;3", "18;1;555010003;555010002; 3", "19;2;555010003;;",
             "20;1;555010001", ""]
    lines_df(spark, lines).write.parquet(str(tmp_path / "sms_records.parquet"))
    got = {(r.is_sms, r.status): r.records for r in telecom.sms_status_counts(spark, str(tmp_path)).collect()}
    assert got == {(True, "3"): 2, (True, " 3"): 1, (True, None): 1, (False, None): 2}


def test_cdr_labels(spark):
    # Made-up call record lines, some deliberately malformed.
    df = lines_df(spark, ["x,007,y", "x,7", "x,a,y", "", ",7,y", "x, 7,y", "x,000,y", "x,12,"])
    got = {r[0]: r[1] for r in telecom.record_type_counts(df).collect()}
    assert got == {"7": 1, "0": 1, "12": 1, "UNKNOWN": 5}


def test_comma_tokens(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,,",), ("solo",), (",x",)], "t string")
    got = [r[0] for r in df.select(comma_tokens(F.col("t"))).collect()]
    assert got == [["a", "", "b"], [], [], ["solo"], ["", "x"]]


def test_state_labels(spark):
    df = spark.createDataFrame([("austin tx",), ("lives in CA",), ("CA, USA",), ("",), (None,), ("\tny",)],
                               "location string")
    got = [r[0] for r in df.select(forum.state_label(F.col("location"))).collect()]
    assert got == ["TX", "IN", "Unknown", "Null or Empty", "Null or Empty", "NY"]


def test_symmetric_anti_join(spark):
    left = spark.createDataFrame([(1, "l1"), (2, "l2"), (None, "ln")], "k int, a string")
    right = spark.createDataFrame([(2, "r2"), (3, "r3a"), (3, "r3b"), (None, "rn")], "j int, b string")
    anti = sorted((tuple(r) for r in equi_join(left, right, "k", "j", "anti", ["a"], ["b"]).collect()), key=repr)
    assert anti == sorted([("l1", None), ("ln", None), (None, "r3a"), (None, "r3b"), (None, "rn")], key=repr)
    full = sorted((tuple(r) for r in equi_join(left, right, "k", "j", "full", ["a"], ["b"]).collect()), key=repr)
    assert full == sorted(anti + [("l2", "r2")], key=repr)


def test_activity_bin_example(spark):
    posts = spark.createDataFrame([(1,), (2,), (2,), (3,), (3,), (3,)], "owner_user_id bigint")
    users = spark.createDataFrame([(1, 10), (2, None)], "id bigint, reputation int")
    got = {r["user_id"]: (r["bin"], r["reputation"]) for r in forum.activity_bins(posts, users).collect()}
    assert got == {1: ("below", 10), 2: ("above", None), 3: ("above", None)}


def test_tag_bins_decode(spark):
    from loglathe.operators.binning import tag_and_keyword_bins
    df = spark.createDataFrame([("<Hive><pig>", "text"), (None, "uses HADOOP"), ("<hadoop>", None)],
                               "tags string, body string")
    got = [sorted(r[0]) for r in df.select(tag_and_keyword_bins(F.col("tags"), F.col("body"),
                                                                ["hadoop", "hive", "pig", "hbase"], ["hadoop"])).collect()]
    assert got == [["hive-tag", "pig-tag"], ["hadoop-post"], ["hadoop-tag"]]


def test_key_value_split(spark):
    df = lines_df(spark, ["\tAcct-Session-Time = 300", "no separator", "a=b=c"])
    got = [(r["key"], r["value"]) for r in split_key_value(df, "=").orderBy("line_no").collect()]
    assert got == [("\tAcct-Session-Time ", " 300"), ("no separator", None), ("a", "b=c")]


def test_grep_is_full_match(spark):
    from loglathe.operators.filters import grep
    df = lines_df(spark, ["abc", "b", "b"])
    assert [r["line"] for r in grep(df, "line", "b").collect()] == ["b", "b"]


def test_access_fields(spark):
    # Made-up access lines covering quoting, missing markers, bad times and wrong field counts.
    rows = ['20240101000000,20240132000000,1.2.3.4,NA,"host, ""x""",12,abc,internet ,S1,P01',
            'STOP_TIME,START_TIME,CLIENT_IP,ACCESS_UNIT,HOSTNAME,INPUT_BYTES,OUTPUT_BYTES,CALLED_ST_ID,SESSION_ID,PARTITION',
            '20240101000000,,1.2.3.4,5,h,1,2,apn,S,P,extra',
            '20240101000000,,1.2.3.4,5,"h,1,2,apn,S,P',
            '']
    parsed = {r["line_no"]: r for r in access.parse_access_lines(lines_df(spark, rows)).collect()}
    r = parsed[1]
    assert r["is_record"] and r["stop_time"].isoformat() == "2024-01-01T00:00:00" and r["start_time"] is None
    assert r["access_unit"] is None and r["hostname"] == 'host, "x"' and r["input_bytes"] == 12
    assert r["output_bytes"] is None and r["called_st_id"] == "internet "
    assert parsed[2]["reject_reason"] == "header"
    assert parsed[3]["reject_reason"] == "field_count"
    assert parsed[4]["reject_reason"] == "malformed_csv"
    assert not parsed[5]["is_record"]


HEADER = "Mon, 01 Jan 2024 10:05:00"


def test_framing_is_split_independent(spark):
    rows = ["orphan a", "orphan b", HEADER, "\tx = 1", "", HEADER, HEADER, "\ty = 2", "\ty = 3", ""]
    df = lines_df(spark, rows)
    want = [("f", 1, "orphan a\norphan b"), ("f", 4, "\tx = 1\n"), ("f", 8, "\ty = 2\n\ty = 3\n")]
    for parts in (1, 2, 3, 4, 7, 10):
        cut = df.repartitionByRange(parts, "line_no").sortWithinPartitions("line_no")
        assert sorted(tuple(r) for r in frame_records(cut, radius.HEADER_REGEX).collect()) == want, parts
        capped = frame_records(cut, radius.HEADER_REGEX, 8).collect()
        assert sorted(r["line_no"] for r in capped) == [4], parts
    mixed = df.orderBy(F.xxhash64("line_no"))
    assert sorted(tuple(r) for r in frame_records(mixed, radius.HEADER_REGEX).collect()) == want


def test_framing_shuffles_only_edge_pieces(spark):
    rows = [line for i in range(3000) for line in (HEADER, f"\tx = {i}", "\ty = 2", "")]
    records = frame_records(lines_df(spark, rows).coalesce(3), radius.HEADER_REGEX)
    assert records.count() == 3000
    assert exchanged_rows(records) <= 2 * 2 * 3


def _session_rows(spark, records):
    # Made-up accounting records: (file, line_no, record text).
    df = spark.createDataFrame(records, "file_name string, line_no bigint, record string")
    events = radius.filter_events(radius.parse_events(df), "all", None, 0, 9_999_999_999)
    return {r["session_id"]: r for r in radius.pair_sessions(events).collect()}


def rec(status, sid, ts=None, dur=None, extra=""):
    out = [f"\tAcct-Status-Type = {status}", f"\tAcct-Session-Id = {sid}"]
    if ts is not None:
        out.append(f"\tEvent-Timestamp = {ts}")
    if dur is not None:
        out.append(f"\tAcct-Session-Time = {dur}")
    return "\n".join(out) + extra


def test_session_pairing_rules(spark):
    got = _session_rows(spark, [
        ("f", 1, rec("Start", "only-start", 100)),
        ("f", 2, rec("Stop", "zero-duration", None, 0)),
        ("f", 3, rec("Start", "derive-stop", 1000)),
        ("f", 4, rec("Stop", "derive-stop", None, 60)),
        ("f", 5, rec("stop", "derive-start", 5000, 100)),
        ("f", 6, rec("Start", "both", 10)),
        ("f", 7, rec("Start", "both", 5)),
        ("f", 8, rec("Stop", "both", 50, 1)),
        ("g", 1, rec("Stop", "both", 60, 2, "\n\tFramed-IP-Address = 1.1.1.1\n\tFramed-IP-Address = \"2.2 .2.2\"")),
        ("f", 9, rec("Interim-Update", "interim", 10, 5)),
    ])
    assert set(got) == {"derive-stop", "derive-start", "both"}
    assert (got["derive-stop"]["start_epoch"], got["derive-stop"]["stop_epoch"]) == (1000, 1060)
    assert (got["derive-start"]["start_epoch"], got["derive-start"]["stop_epoch"]) == (4900, 5000)
    assert (got["both"]["start_epoch"], got["both"]["stop_epoch"], got["both"]["ip"]) == (5, 60, '"2.2.2.2"')


def test_report_formats_times_and_gaps(spark):
    # The record below is made up; its Stop carries a duration, so the start is derived.
    lines = lines_df(spark, [HEADER, "\tAcct-Status-Type = Stop", "\tEvent-Timestamp = 1704103500",
                             "\tAcct-Session-Time = 300", "\tNAS-Identifier = nas1",
                             "\tCalling-Station-Id = 15550100", "\tCalled-Station-Id = internet",
                             "\tFramed-IP-Address = 192.0.2.7", "\tAcct-Input-Octets = 10",
                             "\tAcct-Session-Id = s1", ""])
    events = radius.filter_events(radius.parse_events(radius.radius_records(lines)), "all", None, 0, 2_000_000_000)
    rows = radius.report_rows(radius.pair_sessions(events), 0, 2_000_000_000).collect()
    assert [tuple(r) for r in rows] == [("01/01/2024 10:00:00", "01/01/2024 10:05:00", "192.0.2.7", "internet",
                                        "nas1", "10", "NA", "15550100", "s1")]


def test_generic_csv_columns(spark):
    from loglathe.functions.csv import csv_columns
    df = spark.createDataFrame([('1,"a, b",',), ("1,2",), ('1,"x,3',)], "line string")
    got = [r[0] for r in df.select(csv_columns(F.col("line"), ["id", "name", "note"])).collect()]
    assert tuple(got[0]) == ("1", "a, b", None) and got[1] is None and got[2] is None


def test_pattern_records_from_files(spark, tmp_path):
    from loglathe.plans.lines import read_pattern_records
    (tmp_path / "nas").mkdir()
    (tmp_path / "nas" / "detail").write_text(f"{HEADER}\n\ta = 1\n\n{HEADER}\n\tb = 2\n")
    got = sorted(tuple(r) for r in read_pattern_records(spark, str(tmp_path), radius.HEADER_REGEX).collect())
    assert got == [("nas/detail", 2, "\ta = 1\n"), ("nas/detail", 5, "\tb = 2")]


def test_delimited_writer_file_cap(spark, tmp_path):
    import glob
    from loglathe.sources.sinks import read_delimited, write_delimited
    df = spark.range(0, 100, numPartitions=8).select(F.col("id"), (F.col("id") * 3).alias("x"))
    write_delimited(df, str(tmp_path / "o"), "\t", files=3)
    assert len(glob.glob(str(tmp_path / "o" / "part-*"))) <= 3
    back = read_delimited(spark, str(tmp_path / "o"), ["id", "x"]).collect()
    assert sorted((int(a), int(b)) for a, b in back) == [(i, i * 3) for i in range(100)]
