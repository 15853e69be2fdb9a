"""Usage reports across the telecom logs: quiet spells of subscribers, gateway load, monthly
statements and the reconciliation of RADIUS sessions with access records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglathe.functions.csv import csv_fields
from loglathe.functions.staging import with_evaluated_once
from loglathe.functions.time import compact_time, epoch_to_wall, wall_to_epoch
from loglathe.operators.joins import size_checked_broadcast
from loglathe.plans.access import access_records
from loglathe.plans.common import output_or_scratch
from loglathe.plans.radius import radius_events
from loglathe.plans.telecom import MAX_BROADCAST_SUBSCRIBERS, latest_subscriber_per_number, subscriber_records
from loglathe.session import checkpoint_root
from loglathe.sources.tables import read_table


def once_each(lines: DataFrame) -> DataFrame:
    """Every distinct line text once, so that nothing delivered twice counts twice; positions are blank."""
    return lines.select("line").distinct().select(F.lit("").alias("file_name"), F.lit(0).cast("bigint").alias("line_no"),
                                                  "line")


def _timed(records: DataFrame) -> DataFrame:
    """Records whose start is not after their stop, with both as epoch seconds ``_from`` and ``_to``."""
    return records.where(F.col("start_time") <= F.col("stop_time")).withColumns(
        {"_from": wall_to_epoch(F.col("start_time")), "_to": wall_to_epoch(F.col("stop_time"))})


def session_gaps(records: DataFrame, threshold_seconds: int) -> DataFrame:
    """Stretches longer than ``threshold_seconds`` in which no session of a subscriber runs.

    Starts are grouped into spans as long as the threshold. Two starts in one span lie too close for a gap between
    them, so each span needs only its first start and last stop, however many sessions a subscriber has.
    """
    width = max(threshold_seconds, 1)
    spans = _timed(records.where(F.col("access_unit").isNotNull())).groupBy(
        "access_unit", F.floor(F.col("_from") / F.lit(width)).alias("_span")).agg(
        F.min("_from").alias("_first"), F.max("_to").alias("_last"))
    earlier = Window.partitionBy("access_unit").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    gaps = spans.withColumn("_quiet", F.max("_last").over(earlier))
    seconds = F.col("_first") - F.col("_quiet")
    return gaps.where(seconds > F.lit(threshold_seconds)).select(
        "access_unit", epoch_to_wall(F.col("_quiet")).alias("gap_start"), epoch_to_wall(F.col("_first")).alias("gap_end"),
        seconds.alias("gap_seconds"))


def access_session_gaps(spark: SparkSession, tables_dir: str, threshold_seconds: int = 604800) -> DataFrame:
    """Gaps of more than ``threshold_seconds`` between the access sessions of each subscriber."""
    return session_gaps(access_records(read_table(spark, tables_dir, "access_lines"), keep_line=False), threshold_seconds)


def _bytes() -> Column:
    return F.coalesce("input_bytes", F.lit(0)) + F.coalesce("output_bytes", F.lit(0))


def hourly_load(records: DataFrame) -> DataFrame:
    """Sessions, most sessions at once and bytes per gateway and hour.

    Each session is cut at full hours. Arrivals and departures are summed per second of an hour before they are put in
    order, so the busiest gateway has at most 3,601 rows for an hour.
    """
    timed = _timed(records.where(F.col("hostname").isNotNull())).select(
        "hostname", "_from", "_to", (_bytes().cast("double") / (F.col("_to") - F.col("_from") + 1)).alias("_rate"))

    def hour_of(second: str) -> Column:
        return F.floor(F.col(second) / F.lit(3600))

    pieces = timed.withColumn("_hour", F.explode(F.sequence(hour_of("_from"), hour_of("_to"))))
    begin = F.greatest(F.col("_from") - F.col("_hour") * 3600, F.lit(0))
    end = F.least(F.col("_to") - F.col("_hour") * 3600, F.lit(3599)) + 1
    arrival = F.struct(begin.alias("second"), F.lit(1).alias("change"), F.lit(1).alias("sessions"),
                       (F.col("_rate") * (end - begin)).alias("traffic"))
    departure = F.struct(end.alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("sessions"),
                         F.lit(0.0).alias("traffic"))
    seconds = pieces.select("hostname", "_hour", F.inline(F.array(arrival, departure))) \
        .groupBy("hostname", "_hour", "second").agg(*[F.sum(c).alias(c) for c in ("change", "sessions", "traffic")])
    so_far = Window.partitionBy("hostname", "_hour").orderBy("second") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return seconds.withColumn("running", F.sum("change").over(so_far)).groupBy("hostname", "_hour").agg(
        F.sum("sessions").alias("sessions"), F.max("running").alias("peak_sessions"), F.sum("traffic").alias("traffic")) \
        .select("hostname", epoch_to_wall(F.col("_hour") * 3600).alias("hour"), "sessions", "peak_sessions", "traffic")


def gateway_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity report: sessions, most sessions at once and traffic of every gateway in every hour."""
    return hourly_load(access_records(once_each(read_table(spark, tables_dir, "access_lines")), keep_line=False))


def _month(time: Column) -> Column:
    text = time.cast("string")
    return F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2))


def voice_calls(lines: DataFrame) -> DataFrame:
    """Start, calling number and seconds of every line with seven fields, a real start, a caller and a duration."""
    fields = with_evaluated_once(lines, csv_fields(F.col("line")), "_f", []).where(F.size("_f") == 7)
    calls = fields.select(compact_time(F.get("_f", F.lit(2))).alias("start_time"), F.get("_f", F.lit(3)).alias("calling"),
                          F.get("_f", F.lit(5)).alias("_duration"))
    return calls.where(F.col("start_time").isNotNull() & (F.col("calling") != "")
                       & F.col("_duration").rlike(r"\A[0-9]+\z")) \
        .select("start_time", "calling", F.col("_duration").try_cast("bigint").alias("seconds"))


def subscriber_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement per subscriber: data records and bytes, calls and call seconds, and the registered name.

    Both kinds of usage are stacked and summed in one aggregation, which also covers numbers with only one kind.
    """
    none = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    data = access_records(once_each(read_table(spark, tables_dir, "access_lines")), keep_line=False) \
        .where(F.col("access_unit").isNotNull() & F.col("stop_time").isNotNull()) \
        .select(_month(F.col("stop_time")).alias("month"), F.col("access_unit").alias("msisdn"),
                one.alias("data_records"), _bytes().alias("data_bytes"), none.alias("calls"), none.alias("call_seconds"))
    calls = voice_calls(once_each(read_table(spark, tables_dir, "call_records"))) \
        .select(_month(F.col("start_time")).alias("month"), F.col("calling").alias("msisdn"),
                none.alias("data_records"), none.alias("data_bytes"), one.alias("calls"),
                F.coalesce("seconds", none).alias("call_seconds"))
    totals = ["data_records", "data_bytes", "calls", "call_seconds"]
    usage = data.unionByName(calls).groupBy("month", "msisdn").agg(*[F.sum(c).alias(c) for c in totals])
    register = latest_subscriber_per_number(subscriber_records(read_table(spark, tables_dir, "subscribers")))
    names = size_checked_broadcast(register.select("msisdn", "name"), MAX_BROADCAST_SUBSCRIBERS)
    return usage.join(names, "msisdn", "left").select("month", "msisdn", "name", *totals)


def _bare(col: str) -> Column:
    """A text without double quotes and white space; null when nothing is left."""
    return F.nullif(F.regexp_replace(col, r'(?U)[\s"]', ""), F.lit(""))


def reconciled_sessions(events: DataFrame, records: DataFrame) -> DataFrame:
    """One row per session and subscriber seen in RADIUS events, in access records or in both.

    The two sides are stacked and grouped once. Octets are running totals, so their greatest values count, and
    repeated events change nothing.
    """
    none = F.lit(0).cast("bigint")

    def octets(col: str) -> Column:
        return F.coalesce(F.when(F.col(col).rlike(r"\A[0-9]+\z"), F.col(col).try_cast("bigint")), none)

    radius = events.select(_bare("session_id").alias("session_id"), _bare("msisdn").alias("subscriber"),
                           F.lit(1).alias("_radius"), octets("input_octets").alias("_in"),
                           octets("output_octets").alias("_out"), none.alias("_records"), none.alias("_bytes"))
    access = records.select(_bare("session_id").alias("session_id"), _bare("access_unit").alias("subscriber"),
                            F.lit(0).alias("_radius"), none.alias("_in"), none.alias("_out"),
                            F.lit(1).cast("bigint").alias("_records"), _bytes().alias("_bytes"))
    both = radius.unionByName(access).where(F.col("session_id").isNotNull()).groupBy("session_id", "subscriber").agg(
        F.max("_radius").alias("_radius"), F.sum("_records").alias("access_records"),
        (F.max("_in") + F.max("_out")).alias("radius_bytes"), F.sum("_bytes").alias("access_bytes"))
    status = F.when(F.col("_radius") == 0, "access_only").when(F.col("access_records") == 0, "radius_only") \
        .otherwise("matched")
    return both.select("session_id", "subscriber", status.alias("status"), "access_records", "radius_bytes",
                       "access_bytes")


def radius_access_reconcile(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Match RADIUS sessions with access records; write the sessions that one side lacks to ``output``."""
    checkpoint_root(spark)
    records = access_records(once_each(read_table(spark, tables_dir, "session_access_lines")), keep_line=False)
    sessions = reconciled_sessions(radius_events(spark, tables_dir), records).checkpoint()
    sessions.where(F.col("status") != "matched").write.mode("overwrite").parquet(
        output_or_scratch(spark, output, "unmatched_sessions"))
    return sessions
