"""Streaming jobs: restart on the same checkpoint neither loses nor repeats input."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from loglathe.streaming import jobs
from loglathe.streaming.upsert import UpsertTable

SCHEMA = "file_name string, line_no bigint, line string"


def land(root, name, lines, mtime):
    table = pa.table({"file_name": [name] * len(lines), "line_no": list(range(1, len(lines) + 1)), "line": lines})
    path = os.path.join(root, name.replace("/", "__") + ".parquet")
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def run(query):
    query.awaitTermination()


def test_cdr_counts_survive_restart(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    # Made-up call record lines, one deliberately malformed.
    land(landing, "cdr/1.csv", ["a,01,x", "a,7,y", "bad"], 1_000_000)
    land(landing, "cdr/2.csv", ["b,007,z"], 1_000_100)

    def start():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        return jobs.start_cdr_type_counts(stream, out + "/counts", out + "/ckpt", available_now=True)
    run(start())
    table = UpsertTable(out + "/counts", ["record_type"])
    assert {r[0]: r[1] for r in table.read(spark).collect()} == {"1": 1, "7": 2, "UNKNOWN": 1}
    land(landing, "cdr/3.csv", ["c,1,q", ""], 1_000_200)
    run(start())
    run(start())
    assert {r[0]: r[1] for r in table.read(spark).collect()} == {"1": 2, "7": 2, "UNKNOWN": 2}


HEADER = "Mon, 01 Jan 2024 10:05:00"


def record(status, sid, ts=None, dur=None):
    out = [HEADER, f"\tAcct-Status-Type = {status}", f"\tAcct-Session-Id = {sid}"]
    if ts is not None:
        out.append(f"\tEvent-Timestamp = {ts}")
    if dur is not None:
        out.append(f"\tAcct-Session-Time = {dur}")
    return out + [""]


def test_radius_sessions_revised_by_late_records(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    # Made-up accounting logs: s1 gets its Start late; s2 becomes invalid when a later Stop with d = 0 arrives.
    land(landing, "nas/1", record("Stop", "s1", None, 60) + record("Stop", "s2", 500, 50), 1_000_000)

    def start():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        return jobs.start_radius_sessions(stream, out + "/state", out + "/sessions", out + "/ckpt",
                                          available_now=True)
    run(start())
    got = {r["session_id"]: (r["start_epoch"], r["stop_epoch"]) for r in jobs.read_sessions(spark, out + "/sessions").collect()}
    assert got == {"s2": (450, 500)}
    land(landing, "nas/2", record("Start", "s1", 1000) + record("Stop", "s2", 900, 0), 1_000_100)
    run(start())
    got = {r["session_id"]: (r["start_epoch"], r["stop_epoch"]) for r in jobs.read_sessions(spark, out + "/sessions").collect()}
    assert got == {"s1": (1000, 1060)}


def test_access_ingest_stream_appends_each_file_once(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    schema = "file_name string, line_no bigint, line string, file_mtime timestamp"

    def put(name, lines, mtime):
        import datetime as dt
        t = dt.datetime.fromtimestamp(mtime, dt.timezone.utc)
        table = pa.table({"file_name": [name] * len(lines), "line_no": list(range(1, len(lines) + 1)),
                          "line": lines, "file_mtime": pa.array([t] * len(lines), pa.timestamp("us", tz="UTC"))})
        path = os.path.join(landing, name.replace("/", "__") + ".parquet")
        pq.write_table(table, path)
        os.utime(path, (mtime, mtime))
    # A made-up access record line and a deliberately broken one ("junk").
    rec = "20240101000000,20240101000000,1.1.1.1,5,h,1,2,apn,S,P"
    put("iac/a.csv", [rec, rec, "junk"], 1_000_000)

    def start():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        return jobs.start_access_ingest(stream, out + "/records", out + "/quarantine", out + "/ckpt",
                                        available_now=True)
    run(start())
    put("iac/b.csv", [rec], 1_000_100)
    run(start())
    run(start())
    assert jobs.read_appended(spark, out + "/records").count() == 3
    assert jobs.read_appended(spark, out + "/quarantine").count() == 1


def test_upsert_snapshots_keep_the_same_state(spark):
    from pyspark.sql import functions as F
    path = tempfile.mkdtemp(prefix="upsert-")
    table = UpsertTable(path, ["k"])
    table.write(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    table.write(spark.createDataFrame([(2, "b2"), (3, "c")], "k int, v string"), 1, deleted=F.col("k") == 3)
    table.snapshot(spark, 1)
    table.snapshot(spark, 1)
    table.write(spark.createDataFrame([(1, "a3")], "k int, v string"), 2)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, "a3"), (2, "b2")]
    assert sorted(tuple(r) for r in table.latest(spark, before=2).drop("_batch", "_deleted").collect()) == \
        [(1, "a"), (2, "b2")]


def test_reads_stay_bounded_after_many_batches(spark):
    path = tempfile.mkdtemp(prefix="upsert-")
    table = UpsertTable(path, ["k"], snapshot_every=4)
    for batch in range(11):
        table.write(spark.createDataFrame([(batch % 3, batch)], "k int, v int"), batch)
    history = table.history(spark)
    folders = {os.path.dirname(f) for f in history.inputFiles()}
    assert len(folders) == 1 + 3
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(0, 9), (1, 10), (2, 8)]


def test_hourly_traffic_revises_late_hours_across_restarts(spark):
    import datetime as dt
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    schema = "file_name string, line_no bigint, line string, file_mtime timestamp"

    def put(name, lines, mtime):
        t = dt.datetime.fromtimestamp(mtime, dt.timezone.utc)
        table = pa.table({"file_name": [name] * len(lines), "line_no": list(range(1, len(lines) + 1)),
                          "line": lines, "file_mtime": pa.array([t] * len(lines), pa.timestamp("us", tz="UTC"))})
        path = os.path.join(landing, name.replace("/", "__") + ".parquet")
        pq.write_table(table, path)
        os.utime(path, (mtime, mtime))

    # Made-up access record lines: stop time, start time, then bytes in and out.
    def rec(stop, i, o):
        return f"{stop},{stop},1.1.1.1,5,h,{i},{'' if o is None else o},apn,S,P"
    put("iac/d1.csv", [rec("20240105100000", 1, 2), rec("20240105103000", 3, 4)], 1_704_449_000)

    def start():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        return jobs.start_hourly_traffic(stream, out + "/hourly", out + "/ckpt", available_now=True)
    run(start())
    put("iac/d2.csv", [rec("20240108120000", 5, 6), rec("20240105104500", 10, None)], 1_704_700_000)
    run(start())
    got = {r["window_start"].isoformat(): (r["records"], r["input_bytes"], r["output_bytes"])
           for r in UpsertTable(out + "/hourly", ["window_start"]).read(spark).collect()}
    assert got == {"2024-01-05T10:00:00": (3, 14, 6), "2024-01-08T12:00:00": (1, 5, 6)}
