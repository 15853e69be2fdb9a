"""Streaming ingest and rollups: access records, hourly traffic, call record
types and RADIUS sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglathe.functions.time import epoch_to_wall, wall_to_epoch
from loglathe.plans.access import RECORD_COLUMNS, parse_access_lines
from loglathe.plans.radius import (SESSION_COLUMNS, filter_events, parse_events, radius_records, session_state,
                                   sessions_from_state)
from loglathe.plans.telecom import record_type_label
from loglathe.streaming.upsert import BATCH, UpsertTable


def _start(df: DataFrame, checkpoint: str, batch_fn, available_now: bool, output_mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).foreachBatch(batch_fn)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_access_ingest(lines: DataFrame, records_path: str, quarantine_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Append each new file's access records and rejects to their tables.

    Each micro-batch writes ``<table>/_batch=<id>/``, replacing it on replay,
    so a restart neither loses nor repeats a file.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = parse_access_lines(df).persist()
        try:
            parsed.where("is_record").select(*RECORD_COLUMNS) \
                .write.mode("overwrite").parquet(f"{records_path}/{BATCH}={batch_id}")
            parsed.where(~F.col("is_record")).select("file_name", "line_no", "line", "reject_reason") \
                .write.mode("overwrite").parquet(f"{quarantine_path}/{BATCH}={batch_id}")
        finally:
            parsed.unpersist()
    return _start(lines, checkpoint, batch, available_now, name="access_ingest")


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path).drop(BATCH)


def start_hourly_traffic(lines: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Hourly record and byte totals of access records by stop time, upserted by window start.

    A streaming aggregation keeps one state row per hour; each micro-batch
    emits the windows it changed (update mode), so late deliveries revise
    their own hour however late they are. The state holds one small row per
    hour of the data's whole time span and no record is ever dropped.
    """
    parsed = parse_access_lines(lines).where("is_record").where(F.col("stop_time").isNotNull()) \
        .withColumn("_event_time", F.timestamp_seconds(wall_to_epoch(F.col("stop_time"))))
    hourly = parsed.groupBy(F.window("_event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("input_bytes"), F.lit(0)).alias("input_bytes"),
        F.coalesce(F.sum("output_bytes"), F.lit(0)).alias("output_bytes"))
    table = UpsertTable(table_path, ["window_start"])

    def batch(df: DataFrame, batch_id: int) -> None:
        start = epoch_to_wall(F.unix_seconds(F.col("w.start")))
        table.write(df.select(start.alias("window_start"), "records", "input_bytes", "output_bytes"), batch_id)
    return _start(hourly, checkpoint, batch, available_now, "update", name="hourly_traffic")


def start_cdr_type_counts(lines: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Running counts of call record types, upserted by record type after every micro-batch."""
    counts = lines.groupBy(record_type_label(F.col("line")).alias("record_type")) \
        .agg(F.count(F.lit(1)).alias("records"))
    table = UpsertTable(table_path, ["record_type"])

    def batch(df: DataFrame, batch_id: int) -> None:
        table.write(df, batch_id)
    return _start(counts, checkpoint, batch, available_now, "update", name="cdr_type_counts")


def start_radius_sessions(lines: DataFrame, state_path: str, sessions_path: str, checkpoint: str,
                          start: int = 0, end: int = 9_999_999_999, available_now: bool = False,
                          snapshot_every: int = 20) -> StreamingQuery:
    """Sessions built from RADIUS log files as they land, upserted by session id.

    Every micro-batch frames and parses the records of its files (files
    arrive whole), reduces them to each session's best Start and Stop, and
    merges those with the stored state of the same sessions (a minimum of
    structs, so the order of arrival does not matter). The merged state and
    the session rows it yields are written under the batch id; a session that
    a late record makes invalid is written as deleted. Reads of earlier state
    exclude the batch itself, so a replayed batch gives the same rows. Every
    ``snapshot_every`` batches both tables are snapshotted, so later batches
    read the snapshot plus recent changes, not the whole history.
    """
    state = UpsertTable(state_path, ["session_id"], snapshot_every)
    sessions = UpsertTable(sessions_path, ["session_id"], snapshot_every)
    spark = lines.sparkSession

    def batch(df: DataFrame, batch_id: int) -> None:
        events = filter_events(parse_events(radius_records(df)), "all", None, start, end)
        fresh = session_state(events).persist()
        touched = state.latest(spark, before=batch_id, keys=fresh.select("session_id"))
        partial = fresh if touched is None else fresh.unionByName(touched.select("session_id", "start", "stop"))
        merged = partial.groupBy("session_id").agg(F.min("start").alias("start"), F.min("stop").alias("stop"))
        merged = merged.persist()
        try:
            state.write(merged, batch_id)
            rows = sessions_from_state(merged, keep_flag=True)
            sessions.write(rows.select(*SESSION_COLUMNS, "derived_stop", "_valid"), batch_id,
                           deleted=~F.col("_valid"))
        finally:
            merged.unpersist()
            fresh.unpersist()
    return _start(lines, checkpoint, batch, available_now, name="radius_sessions")


def read_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    cur = UpsertTable(sessions_path, ["session_id"]).read(spark)
    return cur.select(*SESSION_COLUMNS)


__all__ = ["start_access_ingest", "start_hourly_traffic", "start_cdr_type_counts", "start_radius_sessions",
           "read_appended", "read_sessions"]
