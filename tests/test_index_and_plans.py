"""The secondary index under file changes, and plan shapes a result hash cannot see."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from loglathe.operators import indexing
from loglathe.plans import radius, telecom
from loglathe.sources import text_files

from tests.plan_tools import names, scan_metric


def _lines(spark, files):
    rows = []
    for name, (mtime, lines) in files.items():
        for i, line in enumerate(lines):
            rows.append((name, i + 1, mtime, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, file_mtime string, line string") \
        .withColumn("file_mtime", F.col("file_mtime").cast("timestamp"))


# Made-up file states of CSV lines: field 3 is the looked-up value; "short" and '"bad,7' do not parse.
OLD = {"d1": ("2024-01-01 00:00:00", ["a,b,c,7", "a,b,c,7", "x,y,z,8"]),
       "d2": ("2024-01-02 00:00:00", ["a,b,c,9"]),
       "d3": ("2024-01-03 00:00:00", ["q,q,q,7"])}
NEW = {"d1": ("2024-01-01 00:00:00", ["a,b,c,7", "a,b,c,7", "x,y,z,8"]),
       "d2": ("2024-01-05 00:00:00", ["a,b,c,9", "n,e,w,7"]),
       "d4": ("2024-01-06 00:00:00", ["f,r,e,7", "short", '"bad,7'])}


def test_lookup_sees_new_and_changed_files(spark):
    path = tempfile.mkdtemp(prefix="index-")
    indexing.build_index(indexing.table_files(_lines(spark, OLD)), 3, path)
    current = _lines(spark, NEW)
    result, read, total = indexing.indexed_lookup(indexing.table_files(current), path, 3, "7")
    want = sorted(r[0] for r in indexing.scan_lookup(current, 3, "7").collect())
    assert sorted(r[0] for r in result.collect()) == want == ["a,b,c,7", "f,r,e,7", "n,e,w,7"]
    assert (read, total) == (3, 3)
    empty, read, _ = indexing.indexed_lookup(indexing.table_files(current), path, 3, "nowhere")
    assert empty.columns == ["line"]


def test_refresh_equals_rebuild(spark):
    path = tempfile.mkdtemp(prefix="index-")
    indexing.build_index(indexing.table_files(_lines(spark, OLD)), 3, path)
    version = indexing.refresh_index(indexing.table_files(_lines(spark, NEW)), path, 3)
    got = sorted((r[0], tuple(r[1])) for r in spark.read.parquet(version + "/entries").collect())
    fresh = tempfile.mkdtemp(prefix="index-")
    v2 = indexing.build_index(indexing.table_files(_lines(spark, NEW)), 3, fresh)
    want = sorted((r[0], tuple(r[1])) for r in spark.read.parquet(v2 + "/entries").collect())
    assert got == want
    assert indexing.current_version(spark, path) == version


def _write(root, files):
    """Write the files of a state and remove the others; an unchanged file keeps its time."""
    for name in set(os.listdir(root)) - set(files):
        os.remove(os.path.join(root, name))
    for name, (day, lines) in files.items():
        path = os.path.join(root, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
        when = dt.datetime.fromisoformat(day).timestamp()
        os.utime(path, (when, when))


def test_lookup_and_refresh_open_only_listed_and_changed_files(spark, monkeypatch):
    root, path = tempfile.mkdtemp(prefix="files-"), tempfile.mkdtemp(prefix="index-")
    quiet = {f"quiet {i}% [{i}]": ("2024-01-01 00:00:00", [f"a,b,c,{i}0"]) for i in range(20)}
    _write(root, OLD | quiet)
    files = indexing.folder_files(spark, root)
    indexing.build_index(files, 3, path)
    result, read, total = indexing.indexed_lookup(files, path, 3, "7")
    assert sorted(r[0] for r in result.collect()) == ["a,b,c,7", "q,q,q,7"]
    assert (read, total, scan_metric(result)) == (2, 23, 2)

    _write(root, NEW | quiet)
    files = indexing.folder_files(spark, root)
    result, read, total = indexing.indexed_lookup(files, path, 3, "7")
    assert sorted(r[0] for r in result.collect()) == ["a,b,c,7", "f,r,e,7", "n,e,w,7"]
    assert (read, total, scan_metric(result)) == (3, 23, 3)
    opened = []
    watched = indexing.LineFiles(files.state, lambda names: opened.append(names) or files.read(names))
    version = indexing.refresh_index(watched, path, 3)
    refreshed = spark.read.parquet(version + "/entries").orderBy("value").collect()
    assert all(sorted(names) == ["d2", "d4"] for names in opened)
    rebuilt = indexing.build_index(files, 3, tempfile.mkdtemp(prefix="index-"))
    assert refreshed == spark.read.parquet(rebuilt + "/entries").orderBy("value").collect()
    _, stored = indexing.read_index(spark, path)
    assert {r.file_name: r.line_count for r in stored.collect()} == {name: len(x[1]) for name, x in (NEW | quiet).items()}

    result, read, _ = indexing.indexed_lookup(files, path, 3, "70")
    assert [r[0] for r in result.collect()] == ["a,b,c,70"] and read == 1
    assert indexing.indexed_lookup(indexing.folder_files(spark, root), rebuilt.rsplit("/", 1)[0], 3, "none")[0].count() == 0

    monkeypatch.setattr(text_files, "FEW_FILES", 1)
    result, read, _ = indexing.indexed_lookup(files, path, 3, "7")
    assert result.count() == 3 and read == 3 and len(result.collect()) == 3 and scan_metric(result) == 3

    monkeypatch.setattr(indexing, "MAX_LISTED_FILES", 1)
    result, read, total = indexing.indexed_lookup(files, path, 3, "7")
    assert result.count() == 3 and read == total
    again = spark.read.parquet(indexing.refresh_index(files, path, 3) + "/entries").orderBy("value").collect()
    assert again == refreshed


def test_replicated_join_broadcasts_small_register(spark, sf001):
    df = telecom.replicated_access_enrich_inner(spark, sf001)
    df.collect()
    assert any("BroadcastHashJoin" in n for n in names(df))


def test_copartitioned_join_has_no_exchange(spark, sf001):
    s, a = telecom.copartition(spark, sf001, 10)
    for how in ("inner", "full"):
        df = telecom.copartitioned_join(spark, s, a, how)
        df.collect()
        plan = names(df)
        assert "SortMergeJoin" in plan and not any("Exchange" in n for n in plan), plan


def test_copartition_puts_equal_keys_in_equal_buckets(spark, sf001):
    rows = telecom.copartition_tables(spark, sf001).collect()
    by_key = {}
    for r in rows:
        assert 0 <= r["bucket"] < 10
        by_key.setdefault(r["join_key"], set()).add(r["bucket"])
    assert all(len(b) == 1 for b in by_key.values())


def test_radius_records_are_parsed_once_under_filters(spark):
    # A made-up accounting record; the last Calling-Station-Id is blank.
    text = "\n".join(["\tAcct-Status-Type = Start", " Event-Timestamp = 1 0", "\tAcct-Session-Id = s1", "\tAcct-Session-Id = s 2",
                      "\tCalling-Station-Id = 99", "\tCalling-Station-Id = "])
    records = spark.range(1).select(F.lit("nas/1").alias("file_name"), F.col("id").alias("line_no"),
                                    F.concat(F.lit(text), F.lit("\nend"), F.col("id")).alias("record")).persist()
    events = radius.filter_events(radius.parse_events(records), "all", None, 0, 100)
    assert events._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 2
    row = events.first()
    assert (row["session_id"], row["event_timestamp"], row["msisdn"], row["ip"]) == ("s2", "10", None, None)
