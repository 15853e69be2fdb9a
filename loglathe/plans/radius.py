"""RADIUS accounting: record framing, attribute parsing, event filtering,
Start/Stop pairing into sessions and the nine-column session report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.staging import with_evaluated_once
from loglathe.functions.text import WHITESPACE_CLASS
from loglathe.functions.time import epoch_to_wall, hour_text
from loglathe.operators.records import frame_records
from loglathe.plans.common import output_or_scratch
from loglathe.session import checkpoint_root
from loglathe.sources.tables import read_table

# A record header such as "Mon, 01 Jan 2024 10:05:00".
HEADER_REGEX = r"[A-Za-z]{3},\s\d{2}\s[A-Za-z]{3}\s\d{4}\s\d{2}:\d{2}:\d{2}.*"

# Accounting attribute names and the columns they fill, in output order.
ATTRIBUTES = [("Acct-Status-Type", "status_type"), ("Event-Timestamp", "event_timestamp"),
              ("Acct-Session-Time", "session_time"), ("NAS-Identifier", "nas_identifier"),
              ("Calling-Station-Id", "msisdn"), ("Called-Station-Id", "unit"), ("Framed-IP-Address", "ip"),
              ("Acct-Input-Octets", "input_octets"), ("Acct-Output-Octets", "output_octets"),
              ("Acct-Session-Id", "session_id")]
EVENT_COLUMNS = ["file_name", "line_no"] + [c for _, c in ATTRIBUTES]
SESSION_COLUMNS = ["session_id", "start_epoch", "stop_epoch", "ip", "unit", "nas_identifier",
                   "input_octets", "output_octets", "msisdn"]


def radius_records(lines: DataFrame, max_bytes: int | None = None) -> DataFrame:
    return frame_records(lines, HEADER_REGEX, max_bytes)


def parse_events(records: DataFrame) -> DataFrame:
    """Ten attributes per record; last repeat wins, blanks removed, quotes kept.

    Every known ``Name = value`` line of the record is collected first; each
    attribute then takes its last occurrence. A record is parsed once, however
    many filters follow.
    """
    names = "|".join(n.replace("-", "\\-") for n, _ in ATTRIBUTES)
    blank = WHITESPACE_CLASS.replace(r"\s", r" \t\x0b\f\r")  # without the newline
    line_regex = rf"(?dm)^{blank}*+(" + names + r") *=([^\n]*)$"
    found_names = F.regexp_extract_all("record", F.lit(line_regex), 1)
    found_values = F.transform(F.regexp_extract_all("record", F.lit(line_regex), 2),
                               lambda v: F.regexp_replace(v, r"(?U)\s", ""))

    def last(pairs: Column, name: str) -> Column:
        return F.try_element_at(F.filter(pairs, lambda kv: kv["n"] == F.lit(name)), F.lit(-1))["v"]

    found = F.transform(F.array(F.arrays_zip(found_names.alias("n"), found_values.alias("v"))),
                        lambda pairs: F.struct(*[last(pairs, n).alias(c) for n, c in ATTRIBUTES]))
    staged = with_evaluated_once(records, found[0], "_found", ["file_name", "line_no"])
    parsed = staged.select("file_name", "line_no", *[F.when(F.col("_found")[c] != F.lit(""), F.col("_found")[c]).alias(c)
                                                     for _, c in ATTRIBUTES])
    return parsed.where(F.col("session_id").isNotNull())


def integer_text(col: Column) -> Column:
    return F.when(col.rlike(r"\A-?[0-9]+\z"), col.try_cast("bigint"))


def filter_events(events: DataFrame, by: str, value: str | None, start: int, end: int) -> DataFrame:
    """Start and Stop events of one msisdn, one IP or all, inside [start, end] epoch seconds.

    A Start needs an integer timestamp in range; a Stop without an integer
    timestamp passes the time test (its stop time is derived later).
    """
    status = F.lower(F.col("status_type"))
    ts = integer_text(F.col("event_timestamp"))
    in_range = ts.between(F.lit(start), F.lit(end))
    timed = F.when(status == "start", F.coalesce(in_range, F.lit(False))) \
        .when(status == "stop", F.coalesce(in_range, ts.isNull()))
    cond = status.isin("start", "stop") & timed
    if by == "msisdn":
        cond = cond & (F.col("msisdn") == F.lit(value))
    elif by == "ip":
        cond = cond & (F.col("ip") == F.lit(value))
    elif by != "all":
        raise ValueError("by must be msisdn, ip or all")
    return events.where(cond).withColumn("event_type", F.upper(F.col("status_type")))


def event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


STOP_FIELDS = ["ip", "unit", "nas_identifier", "input_octets", "output_octets", "msisdn"]


def session_state(events: DataFrame) -> DataFrame:
    """Per session id: the chosen Start and the chosen Stop (mergeable minima).

    Start: smallest timestamp, then file and line. Stop: largest timestamp
    (missing or non-integer ranks lowest), then smallest file and line. Both
    are minima of structs, so partial results merge in any order.
    """
    ts = F.coalesce(integer_text(F.col("event_timestamp")), F.lit(0))
    is_start = F.col("event_type") == "START"
    start = F.when(is_start, F.struct(ts.alias("ts"), "file_name", "line_no"))
    stop = F.when(~is_start, F.struct((-ts).alias("neg_ts"), F.col("file_name"), F.col("line_no"),
                                      F.coalesce(integer_text(F.col("session_time")), F.lit(0)).alias("d"),
                                      *[F.col(c) for c in STOP_FIELDS]))
    return events.groupBy("session_id").agg(F.min(start).alias("start"), F.min(stop).alias("stop"))


def sessions_from_state(state: DataFrame, keep_flag: bool = False) -> DataFrame:
    """Apply the pairing rules: derive a missing start or stop from the duration, drop the rest."""
    a = F.coalesce(F.col("start.ts"), F.lit(0))
    b = -F.col("stop.neg_ts")
    d = F.col("stop.d")
    start_epoch = F.when((b == 0), a).when(a == 0, b - d).otherwise(a)
    stop_epoch = F.when(b == 0, a + d).otherwise(b)
    valid = F.col("stop").isNotNull() & F.when(b == 0, (a != 0) & (d != 0)).when(a == 0, d != 0).otherwise(True)
    out = state.select("session_id", valid.alias("_valid"), start_epoch.alias("start_epoch"),
                       stop_epoch.alias("stop_epoch"), (b == 0).alias("derived_stop"),
                       *[F.col("stop")[c].alias(c) for c in STOP_FIELDS])
    if keep_flag:
        return out
    return out.where("_valid").drop("_valid")


def pair_sessions(events: DataFrame) -> DataFrame:
    return sessions_from_state(session_state(events))


def radius_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_events(radius_records(read_table(spark, tables_dir, "radius_lines")))


ALL_FROM, ALL_TO = 1704067200, 1719791999


def radius_record_framing(spark: SparkSession, tables_dir: str, max_bytes: int | None = 2048) -> DataFrame:
    """Header-delimited records of every log file; oversized records skipped."""
    return radius_records(read_table(spark, tables_dir, "radius_lines"), max_bytes)


def radius_parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten accounting attributes of every record with a session id."""
    return radius_events(spark, tables_dir)


def radius_filter_events(spark: SparkSession, tables_dir: str, by: str = "all", value: str | None = None,
                         start: int = ALL_FROM, end: int = ALL_TO) -> DataFrame:
    """Start and Stop events passing the target and time filter."""
    return filter_events(radius_events(spark, tables_dir), by, value, start, end)


def radius_event_counts(spark: SparkSession, tables_dir: str, by: str = "all", value: str | None = None,
                        start: int = ALL_FROM, end: int = ALL_TO) -> DataFrame:
    """Passing events counted as START or STOP."""
    return event_counts(radius_filter_events(spark, tables_dir, by, value, start, end))


def radius_pair_sessions(spark: SparkSession, tables_dir: str, by: str = "all", value: str | None = None,
                         start: int = ALL_FROM, end: int = ALL_TO) -> DataFrame:
    """Sessions paired from the filtered events."""
    return pair_sessions(radius_filter_events(spark, tables_dir, by, value, start, end)) \
        .select(*SESSION_COLUMNS)


REPORT_COLUMNS = ["START_TIME", "STOP_TIME", "IP", "UNIT", "HOSTNAME", "INPUT", "OUTPUT", "MSISDN", "SESSION_ID"]


def report_rows(sessions: DataFrame, start: int, end: int) -> DataFrame:
    """The nine text columns; derived stop times must fall in [start, end]; ``NA`` for nulls."""
    kept = sessions.where(~F.col("derived_stop") | F.col("stop_epoch").between(F.lit(start), F.lit(end)))

    def fmt(c: str) -> Column:
        text = epoch_to_wall(F.col(c)).cast("string")
        date = F.concat_ws("/", *[F.substring(text, at, n) for at, n in ((9, 2), (6, 2), (1, 4))])
        return F.when(text.isNotNull(), F.concat(date, F.lit(" "), F.substring(text, 12, 8)))

    cols = [fmt("start_epoch"), fmt("stop_epoch"), F.col("ip"), F.col("unit"), F.col("nas_identifier"),
            F.col("input_octets"), F.col("output_octets"), F.col("msisdn"), F.col("session_id")]
    return kept.select(*[F.coalesce(c, F.lit("NA")).alias(n) for c, n in zip(cols, REPORT_COLUMNS)])


def session_report(lines: DataFrame, by: str, value: str | None, start: int, end: int,
                   output: str) -> tuple[DataFrame, dict]:
    """Frame, parse, filter, pair and write the report as one CSV file ordered by session id.

    The rows are range-partitioned and sorted in parallel and checkpointed to
    the shared checkpoint folder; the single writer then only concatenates
    the ordered parts. START and STOP event counts are gathered on the way.
    """
    events = filter_events(parse_events(radius_records(lines)), by, value, start, end)
    obs = Observation("radius_events")
    events = events.observe(obs, F.count_if(F.col("event_type") == "START").alias("START"),
                            F.count_if(F.col("event_type") == "STOP").alias("STOP"))
    rows = report_rows(pair_sessions(events), start, end)
    text = F.concat_ws(",", *[F.col(c) for c in REPORT_COLUMNS])
    checkpoint_root(rows.sparkSession)
    parts = int(spark_partitions(rows))
    ordered = rows.select(*REPORT_COLUMNS) \
        .repartitionByRange(parts, "SESSION_ID").sortWithinPartitions("SESSION_ID").checkpoint()
    ordered.select(text.alias("value")).coalesce(1).write.mode("overwrite").text(output)
    return ordered, dict(obs.get)


def spark_partitions(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.shuffle.partitions")


def radius_report_job(spark: SparkSession, input_dir: str, output: str, by: str, value: str | None,
                      start: int, end: int) -> dict:
    """Entry point: input lines, output folder, target kind, target value or all, from and to."""
    _, counts = session_report(spark.read.parquet(input_dir), by, value, start, end, output)
    return counts


def radius_session_report(spark: SparkSession, tables_dir: str, by: str = "all", value: str | None = None,
                          start: int = ALL_FROM, end: int = ALL_TO, output: str | None = None) -> DataFrame:
    """The nine-column session report, also written as one CSV file."""
    out = output_or_scratch(spark, output, "radius_report")
    return session_report(read_table(spark, tables_dir, "radius_lines"), by, value, start, end, out)[0]


def radius_subscriber_hour_profile(spark: SparkSession, tables_dir: str, msisdn: str = "9900000000000",
                                   start: int = ALL_FROM, end: int = ALL_TO) -> DataFrame:
    """Sessions of one subscriber per two-digit UTC hour of their start."""
    events = filter_events(radius_events(spark, tables_dir), "msisdn", msisdn, start, end)
    sessions = pair_sessions(events)
    kept = sessions.where(~F.col("derived_stop") | F.col("stop_epoch").between(F.lit(start), F.lit(end)))
    hour = hour_text(epoch_to_wall(F.col("start_epoch")))
    return kept.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("sessions"))


# Reference SQL (DuckDB) for framing, parsing, filtering, pairing and the report.
def _records_sql(max_bytes: int | None) -> str:
    cap = f"WHERE strlen(record) <= {max_bytes}" if max_bytes is not None else ""
    return f"""marked AS (
  SELECT file_name, line_no, line,
         regexp_full_match(line, '[A-Za-z]{{3}},\\s\\d{{2}}\\s[A-Za-z]{{3}}\\s\\d{{4}}\\s\\d{{2}}:\\d{{2}}:\\d{{2}}.*') AS hdr
  FROM radius_lines
), keyed AS (
  SELECT *, coalesce(max(CASE WHEN hdr THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS k
  FROM marked
), framed AS (
  SELECT file_name, min(line_no) AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS record
  FROM keyed WHERE NOT hdr GROUP BY file_name, k
), records AS (SELECT * FROM framed {cap})"""


def _attr_sql(name: str) -> str:
    pat = "(?m)^[ \\t\\r\\f\\x0B]*" + name + " *=([^\\n]*)$"
    raw = f"regexp_extract_all(record, '{pat}', 1)"
    return f"nullif(regexp_replace({raw}[-1], '\\s', '', 'g'), '')"


def _events_sql() -> str:
    cols = ", ".join(f"{_attr_sql(n)} AS {c}" for n, c in ATTRIBUTES)
    return f"""{_records_sql(None)},
parsed AS (SELECT file_name, line_no, {cols} FROM records),
events AS (SELECT * FROM parsed WHERE session_id IS NOT NULL)"""


def _int_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _filtered_sql(by: str = "all", value: str | None = None, lo: int = ALL_FROM, hi: int = ALL_TO) -> str:
    target = {"all": "TRUE", "msisdn": f"msisdn = '{value}'", "ip": f"ip = '{value}'"}[by]
    ts = _int_sql("event_timestamp")
    return f"""{_events_sql()},
filtered AS (
  SELECT *, upper(status_type) AS event_type, {ts} AS ts FROM events
  WHERE lower(status_type) IN ('start', 'stop') AND {target}
    AND CASE WHEN lower(status_type) = 'start' THEN coalesce({ts} BETWEEN {lo} AND {hi}, false)
             ELSE coalesce({ts} BETWEEN {lo} AND {hi}, {ts} IS NULL) END
)"""


def _sessions_sql(by: str = "all", value: str | None = None, lo: int = ALL_FROM, hi: int = ALL_TO) -> str:
    d = _int_sql("session_time")
    return f"""{_filtered_sql(by, value, lo, hi)},
stops AS (SELECT *, coalesce(ts, 0) AS b, coalesce({d}, 0) AS d,
                 row_number() OVER (PARTITION BY session_id ORDER BY coalesce(ts, 0) DESC, file_name, line_no) AS rn
          FROM filtered WHERE event_type = 'STOP'),
starts AS (SELECT session_id, min(ts) AS a FROM filtered WHERE event_type = 'START' GROUP BY 1),
paired AS (SELECT s.*, coalesce(st.a, 0) AS a FROM stops s LEFT JOIN starts st USING (session_id) WHERE rn = 1),
sessions AS (
  SELECT session_id, CASE WHEN b = 0 THEN a WHEN a = 0 THEN b - d ELSE a END AS start_epoch,
         CASE WHEN b = 0 THEN a + d ELSE b END AS stop_epoch, b = 0 AS derived_stop,
         ip, unit, nas_identifier, input_octets, output_octets, msisdn
  FROM paired WHERE CASE WHEN b = 0 THEN a <> 0 AND d <> 0 WHEN a = 0 THEN d <> 0 ELSE TRUE END
)"""


RADIUS_RECORD_FRAMING_SQL = f"WITH {_records_sql(2048)} SELECT file_name, line_no, record FROM records"
RADIUS_PARSE_EVENTS_SQL = f"WITH {_events_sql()} SELECT * FROM events"
RADIUS_FILTER_EVENTS_SQL = f"WITH {_filtered_sql()} SELECT * EXCLUDE (ts) FROM filtered"
RADIUS_EVENT_COUNTS_SQL = f"WITH {_filtered_sql()} SELECT event_type, count(*) AS events FROM filtered GROUP BY 1"
RADIUS_PAIR_SESSIONS_SQL = f"""WITH {_sessions_sql()} SELECT session_id, start_epoch, stop_epoch, ip, unit,
  nas_identifier, input_octets, output_octets, msisdn FROM sessions"""
RADIUS_SESSIONS_STREAM_SQL = f"""WITH {_sessions_sql("all", None, 0, 9999999999)} SELECT session_id, start_epoch,
  stop_epoch, ip, unit, nas_identifier, input_octets, output_octets, msisdn FROM sessions"""


def _report_sql(by: str = "all", value: str | None = None, lo: int = ALL_FROM, hi: int = ALL_TO) -> str:
    def fmt(x: str) -> str:
        return f"strftime(make_timestamp({x} * 1000000), '%d/%m/%Y %H:%M:%S')"

    return f"""WITH {_sessions_sql(by, value, lo, hi)},
kept AS (SELECT * FROM sessions WHERE NOT derived_stop OR stop_epoch BETWEEN {lo} AND {hi})
SELECT coalesce({fmt("start_epoch")}, 'NA') AS START_TIME, coalesce({fmt("stop_epoch")}, 'NA') AS STOP_TIME,
       coalesce(ip, 'NA') AS IP, coalesce(unit, 'NA') AS UNIT, coalesce(nas_identifier, 'NA') AS HOSTNAME,
       coalesce(input_octets, 'NA') AS INPUT, coalesce(output_octets, 'NA') AS OUTPUT,
       coalesce(msisdn, 'NA') AS MSISDN, coalesce(session_id, 'NA') AS SESSION_ID
FROM kept"""


RADIUS_SESSION_REPORT_SQL = _report_sql()
RADIUS_SUBSCRIBER_HOUR_PROFILE_SQL = f"""WITH {_sessions_sql("msisdn", "9900000000000")},
kept AS (SELECT * FROM sessions WHERE NOT derived_stop OR stop_epoch BETWEEN {ALL_FROM} AND {ALL_TO})
SELECT strftime(make_timestamp(start_epoch * 1000000), '%H') AS hour, count(*) AS sessions FROM kept GROUP BY 1"""
