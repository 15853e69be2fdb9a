"""Internet access records: ingest, quality counts, hourly and monthly profiles,
sorting, anonymising, binning, traffic rollups and sketches.

Access lines are comma-separated with standard quoting. A line is a record
when it parses into exactly ten fields and is not the ``STOP_TIME,...``
header. Fields are verbatim; an empty field or ``NA`` is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.csv import csv_fields, decimal_integer, first_field, null_if_missing
from loglathe.functions.staging import with_evaluated_once
from loglathe.functions.time import compact_time, hour_text
from loglathe.operators import ordering
from loglathe.operators.binning import write_binned
from loglathe.operators.ordering import top_k, total_order_sort
from loglathe.plans.common import output_or_scratch, write_split_outcome
from loglathe.session import checkpoint_root
from loglathe.sources.sinks import read_delimited, read_sequence_file, write_delimited, write_sequence_file
from loglathe.sources.tables import read_table

ACCESS_FIELDS = ["stop_time", "start_time", "client_ip", "access_unit", "hostname", "input_bytes",
                 "output_bytes", "called_st_id", "session_id", "partition"]
RECORD_COLUMNS = ["file_name", "line_no"] + ACCESS_FIELDS
HEADER_FIRST_FIELD = "STOP_TIME"
MISSING = ("", "NA")


def _record_flag(fields: Column) -> Column:
    return fields.isNotNull() & (F.size(fields) == 10) & (F.get(fields, 0) != F.lit(HEADER_FIRST_FIELD))


def _reason(line: Column, fields: Column) -> Column:
    return (F.when(first_field(line) == F.lit(HEADER_FIRST_FIELD), F.lit("header"))
            .when(fields.isNull(), F.lit("malformed_csv"))
            .when(F.size(fields) != 10, F.lit("field_count")))


def _split_once(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Split every line once; ``_s0``..``_s9`` hold the ten fields with missing markers as null.

    The normalised fields are their own projection so that later typed
    expressions refer to them instead of repeating them, which keeps the
    generated code of the stage small enough to be compiled.
    """
    once = with_evaluated_once(lines, csv_fields(F.col("line")), "_f", ["file_name", "line_no", "line", *extra])
    return once.select("file_name", "line_no", "line", *extra, "_f",
                       F.coalesce(_record_flag(F.col("_f")), F.lit(False)).alias("_rec"),
                       *[null_if_missing(F.get(F.col("_f"), i), MISSING).alias(f"_s{i}") for i in range(10)])


def _typed_fields() -> list[Column]:
    s = [F.col(f"_s{i}") for i in range(10)]
    return [compact_time(s[0]), compact_time(s[1]), s[2], s[3], s[4],
            decimal_integer(s[5]), decimal_integer(s[6]), s[7], s[8], s[9]]


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Typed access fields for every line, with ``is_record`` and ``reject_reason``.

    Keeps ``file_name``, ``line_no`` and ``line`` of the input; typed fields
    are null on rejects.
    """
    staged = _split_once(lines)
    return staged.select("file_name", "line_no", "line", F.col("_rec").alias("is_record"),
                         F.when(~F.col("_rec"), _reason(F.col("line"), F.col("_f"))).alias("reject_reason"),
                         *[F.when(F.col("_rec"), c).alias(name) for c, name in zip(_typed_fields(), ACCESS_FIELDS)])


def access_records(lines: DataFrame, keep_line: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """The access records (valid ten-field lines), typed, with the line text when asked and ``extra`` columns."""
    staged = _split_once(lines, extra).where("_rec")
    return staged.select("file_name", "line_no", *[c.alias(n) for c, n in zip(_typed_fields(), ACCESS_FIELDS)],
                         *(["line"] if keep_line else []), *extra)


def ingest_counts_metrics() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == "record").alias("records"),
        F.count_if((F.col("outcome") == "reject") & (F.col("reject_reason") == "header")).alias("header_lines"),
        F.count_if((F.col("outcome") == "reject") & (F.col("reject_reason") != "header")).alias("other_rejects"),
        F.count_if((F.col("outcome") == "record") & F.col("stop_time").isNull()).alias("null_stop_time"),
    ]


def ingest_access(lines: DataFrame, output: str) -> tuple[str, str, dict]:
    """Write typed access records and quarantined rejects from one read; return paths and counts.

    Counts (lines, records, header_lines, other_rejects, null_stop_time) are
    gathered by the writing job itself through an observation.
    """
    obs = Observation("access_ingest")
    parsed = parse_access_lines(lines)
    records, rejects = write_split_outcome(
        parsed.withColumnRenamed("is_record", "_ok"), "_ok", RECORD_COLUMNS,
        ["line", "reject_reason"], output, obs, ingest_counts_metrics())
    return records, rejects, dict(obs.get)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines")


def ingest_access_csv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Ingest access lines into a typed record table and a quarantine; return the records."""
    out = output_or_scratch(spark, output, "access_ingest")
    records, _, _ = ingest_access(_lines(spark, tables_dir), out)
    return spark.read.parquet(records).select(*RECORD_COLUMNS)


def access_ingest_counts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Quality counts gathered while the ingest runs, as one row."""
    out = output_or_scratch(spark, output, "access_ingest")
    _, _, counts = ingest_access(_lines(spark, tables_dir), out)
    names = ["lines", "records", "header_lines", "other_rejects", "null_stop_time"]
    return spark.createDataFrame([tuple(int(counts[n]) for n in names)], ", ".join(f"{n} bigint" for n in names))


def _ip_prefilter(lines: DataFrame, ip: str) -> DataFrame:
    """Cheap substring test on the raw line before CSV parsing (the exact test follows)."""
    if ip and '"' not in ip:
        return lines.where(F.col("line").contains(ip))
    return lines


def hour_profile(records: DataFrame, ip: str, start: str, end: str) -> DataFrame:
    """Records of one client IP with stop time in [start, end], counted per two-digit hour."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    kept = records.where((F.col("client_ip") == F.lit(ip)) & F.col("stop_time").between(lo, hi))
    return kept.groupBy(hour_text(F.col("stop_time")).alias("hour")).agg(F.count(F.lit(1)).alias("records"))


def access_hour_profile(spark: SparkSession, tables_dir: str, ip: str = "100.64.0.1",
                        start: str = "2024-01-05 00:00:00", end: str = "2024-01-25 23:59:59") -> DataFrame:
    """At which hours of the day did one client IP connect between two times."""
    records = access_records(_ip_prefilter(_lines(spark, tables_dir), ip), keep_line=False)
    return hour_profile(records, ip, start, end)


def stored_hour_profile(spark: SparkSession, tables_dir: str, output: str | None = None, ip: str = "100.64.0.1",
                        start: str = "2024-01-05 00:00:00", end: str = "2024-01-25 23:59:59") -> DataFrame:
    """The hour profile, written as a SequenceFile of (hour, count) and read back."""
    return hour_profile_job(spark, output_or_scratch(spark, output, "hour_profile"), tables_dir, ip, start, end)


def hour_profile_job(spark: SparkSession, output: str, input_dir: str, ip: str, start: str, end: str) -> DataFrame:
    """Entry point: write the hour profile as a SequenceFile of (hour, count); return it read back."""
    rows = access_hour_profile(spark, input_dir, ip, start, end)
    write_sequence_file(rows.select("hour", F.col("records").cast("string").alias("n")), output, "hour", "n")
    back = read_sequence_file(spark, output, "hour", "n")
    return back.select("hour", F.col("n").cast("bigint").alias("records"))


def access_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per calendar month (``yyyyMM``) of stop time; null stop times are not counted."""
    records = access_records(_lines(spark, tables_dir), keep_line=False).where(F.col("stop_time").isNotNull())
    return records.groupBy(F.replace(F.substring(F.col("stop_time").cast("string"), 1, 7), F.lit("-"), F.lit("")).alias("month")) \
        .agg(F.count(F.lit(1)).alias("records"))


def access_stop_time_sort(spark: SparkSession, tables_dir: str, partitions: int = 10,
                          output: str | None = None) -> DataFrame:
    """Globally sort access records by stop time into ``partitions`` range-ordered text files.

    The sorted parts are checkpointed once to the shared checkpoint folder;
    the text files and the returned rows both read them, so the sort runs once.
    """
    records = access_records(_lines(spark, tables_dir)).select("file_name", "line_no", "stop_time", "line")
    checkpoint_root(spark)
    ordered = total_order_sort(records, F.col("stop_time"), partitions).checkpoint()
    out = output_or_scratch(spark, output, "access_sorted")
    ordered.select(F.col("line").alias("value")).write.mode("overwrite").text(out)
    return ordered


ANONYMIZED = ["stop_time", "start_time", "hostname", "input_bytes", "output_bytes", "called_st_id",
              "session_id", "partition"]


def access_anonymize(spark: SparkSession, tables_dir: str, seed: int = 7, partitions: int | None = None,
                     output: str | None = None) -> DataFrame:
    """Drop client IP and subscriber number and write the rows in a seeded random order."""
    records = access_records(_lines(spark, tables_dir), keep_line=False)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shuffled = ordering.drop_and_shuffle(records, ["client_ip", "access_unit"], seed, ["file_name", "line_no"],
                                         partitions).select(*ANONYMIZED)
    out = output_or_scratch(spark, output, "access_anonymized")
    shuffled.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def access_apn_bins(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write every record's original line into the folder of its verbatim access point name, with the records per bin.

    ``operators.binning.bin_counts`` reads the counts; the null bin holds records without an access point name.
    """
    records = access_records(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "line", F.col("called_st_id").alias("bin"))
    out = output_or_scratch(spark, output, "access_apn_bins")
    return write_binned(records, "bin", out).select("file_name", "line_no", "bin")


def access_daily_bytes_by_apn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and access point name: records, byte sums and distinct subscribers."""
    records = access_records(_lines(spark, tables_dir), keep_line=False).where(F.col("stop_time").isNotNull())
    return records.groupBy(F.to_date("stop_time").alias("day"), F.col("called_st_id").alias("apn")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("input_bytes").alias("input_bytes"),
        F.sum("output_bytes").alias("output_bytes"),
        F.count_distinct("access_unit").alias("subscribers"),
    )


def top_subscribers_by_traffic(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` subscribers with the most bytes in plus out; ties to the smaller number."""
    records = access_records(_lines(spark, tables_dir), keep_line=False).where(F.col("access_unit").isNotNull())
    per_unit = records.groupBy("access_unit").agg(
        (F.coalesce(F.sum("input_bytes"), F.lit(0)) + F.coalesce(F.sum("output_bytes"), F.lit(0))).alias("traffic"),
        F.count(F.lit(1)).alias("records"))
    ranked = top_k(per_unit, [F.col("traffic").desc(), F.col("access_unit").asc()], k)
    return ranked.select("rank", "access_unit", "traffic", "records")


def access_heavy_client_ips(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Client IPs holding at least ``share`` of all records, with their record counts.

    The input is read once: a partial aggregation per IP (which absorbs a hot address map-side) gives one row per
    address, which is checkpointed to the shared folder. The total is the sum of those rows, so a rerun of lost tasks
    cannot change it. Counts are exact, which meets the stated error bounds.
    """
    records = access_records(_lines(spark, tables_dir), keep_line=False).where(F.col("client_ip").isNotNull())
    checkpoint_root(spark)
    per_ip = records.groupBy("client_ip").agg(F.count("*").alias("records")).checkpoint()
    return per_ip.where(F.col("records") >= share * per_ip.select(F.sum("records")).scalar())


def access_distinct_subscribers_by_apn(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subscribers per access point name (HyperLogLog++, relative error ``rsd``)."""
    records = access_records(_lines(spark, tables_dir), keep_line=False)
    return records.groupBy(F.col("called_st_id").alias("apn")).agg(
        F.approx_count_distinct("access_unit", rsd).alias("subscribers"))


def sequence_file_roundtrip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write (session id, line) pairs of all records to a SequenceFile and read them back."""
    records = access_records(_lines(spark, tables_dir))
    pairs = records.select(F.coalesce("session_id", F.lit("")).alias("key"), F.col("line").alias("value"))
    out = output_or_scratch(spark, output, "access_pairs.seq")
    write_sequence_file(pairs, out)
    return read_sequence_file(spark, out)


def write_delimited_text(spark: SparkSession, tables_dir: str, ip: str = "100.64.0.1",
                         start: str = "2024-01-05 00:00:00", end: str = "2024-01-25 23:59:59",
                         output: str | None = None) -> DataFrame:
    """Write the hour profile as one tab-separated file, replacing earlier output; read it back."""
    rows = access_hour_profile(spark, tables_dir, ip, start, end)
    out = output_or_scratch(spark, output, "hour_profile.tsv")
    write_delimited(rows.orderBy("hour"), out, "\t", single_file=True)
    back = read_delimited(spark, out, ["hour", "records"])
    return back.select("hour", F.col("records").cast("bigint").alias("records"))


# Reference SQL (DuckDB) stating what the access queries return, over the landed tables.
_SQL_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def _sql_unquote(x: str) -> str:
    return f"""(CASE WHEN starts_with({x}, '"') THEN replace({x}[2:-2], '""', '"') ELSE {x} END)"""


def _sql_value(x: str) -> str:
    return f"(CASE WHEN {x} IN ('', 'NA') THEN NULL ELSE {x} END)"


def _sql_time(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{14}}') THEN try_strptime({x}, '%Y%m%d%H%M%S') END)"


def _sql_int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _access_records_cte() -> str:
    groups = ",".join([_SQL_FIELD] * 10)
    names = ", ".join(f"'f{i}'" for i in range(10))
    vals = [_sql_value(_sql_unquote(f"f.f{i}")) for i in range(10)]
    typed = [f"{_sql_time(vals[0])} AS stop_time", f"{_sql_time(vals[1])} AS start_time",
             f"{vals[2]} AS client_ip", f"{vals[3]} AS access_unit", f"{vals[4]} AS hostname",
             f"{_sql_int(vals[5])} AS input_bytes", f"{_sql_int(vals[6])} AS output_bytes",
             f"{vals[7]} AS called_st_id", f"{vals[8]} AS session_id", f"{vals[9]} AS partition"]
    return f"""access_parsed AS (
  SELECT file_name, line_no, line, regexp_full_match(line, '{groups}') AS ok,
         regexp_extract(line, '^{groups}$', [{names}]) AS f
  FROM access_lines
), access_records AS (
  SELECT file_name, line_no, line, {", ".join(typed)}
  FROM access_parsed WHERE ok AND {_sql_unquote("f.f0")} <> 'STOP_TIME'
)"""


ACCESS_RECORDS_CTE = _access_records_cte()

INGEST_ACCESS_CSV_SQL = f"""WITH {ACCESS_RECORDS_CTE}
SELECT file_name, line_no, stop_time, start_time, client_ip, access_unit, hostname, input_bytes, output_bytes,
       called_st_id, session_id, partition FROM access_records"""

ACCESS_INGEST_COUNTS_SQL = f"""WITH {ACCESS_RECORDS_CTE},
first_fields AS (
  SELECT file_name, line_no, {_sql_unquote("regexp_extract(line, '^" + _SQL_FIELD + "', 1)")} AS first
  FROM access_lines
)
SELECT (SELECT count(*) FROM access_lines) AS lines,
       (SELECT count(*) FROM access_records) AS records,
       (SELECT count(*) FROM first_fields WHERE first = 'STOP_TIME') AS header_lines,
       (SELECT count(*) FROM access_lines) - (SELECT count(*) FROM access_records)
         - (SELECT count(*) FROM first_fields WHERE first = 'STOP_TIME') AS other_rejects,
       (SELECT count(*) FROM access_records WHERE stop_time IS NULL) AS null_stop_time"""

ACCESS_HOUR_PROFILE_SQL = f"""WITH {ACCESS_RECORDS_CTE}
SELECT strftime(stop_time, '%H') AS hour, count(*) AS records FROM access_records
WHERE client_ip = '100.64.0.1'
  AND stop_time BETWEEN TIMESTAMP '2024-01-05 00:00:00' AND TIMESTAMP '2024-01-25 23:59:59'
GROUP BY 1"""

WRITE_DELIMITED_TEXT_SQL = ACCESS_HOUR_PROFILE_SQL

ACCESS_MONTH_COUNTS_SQL = f"""WITH {ACCESS_RECORDS_CTE}
SELECT strftime(stop_time, '%Y%m') AS month, count(*) AS records FROM access_records
WHERE stop_time IS NOT NULL GROUP BY 1"""

ACCESS_STOP_TIME_SORT_SQL = f"""WITH {ACCESS_RECORDS_CTE}
SELECT file_name, line_no, stop_time, line FROM access_records"""

ACCESS_ANONYMIZE_SQL = f"""WITH {ACCESS_RECORDS_CTE}
SELECT stop_time, start_time, hostname, input_bytes, output_bytes, called_st_id, session_id, partition
FROM access_records"""

ACCESS_APN_BINS_SQL = f"""WITH {ACCESS_RECORDS_CTE}
SELECT file_name, line_no, called_st_id AS bin FROM access_records"""

ACCESS_DAILY_BYTES_BY_APN_SQL = f"""WITH {ACCESS_RECORDS_CTE}
SELECT CAST(stop_time AS DATE) AS day, called_st_id AS apn, count(*) AS records,
       CAST(sum(input_bytes) AS BIGINT) AS input_bytes, CAST(sum(output_bytes) AS BIGINT) AS output_bytes,
       count(DISTINCT access_unit) AS subscribers
FROM access_records WHERE stop_time IS NOT NULL GROUP BY 1, 2"""

TOP_SUBSCRIBERS_BY_TRAFFIC_SQL = f"""WITH {ACCESS_RECORDS_CTE},
per_unit AS (
  SELECT access_unit, CAST(coalesce(sum(input_bytes), 0) + coalesce(sum(output_bytes), 0) AS BIGINT) AS traffic,
         count(*) AS records
  FROM access_records WHERE access_unit IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY traffic DESC, access_unit) AS INTEGER) AS rank, access_unit, traffic, records
FROM per_unit ORDER BY traffic DESC, access_unit LIMIT 10"""

ACCESS_HEAVY_CLIENT_IPS_SQL = f"""WITH {ACCESS_RECORDS_CTE},
per_ip AS (SELECT client_ip, count(*) AS records FROM access_records WHERE client_ip IS NOT NULL GROUP BY 1)
SELECT client_ip, records FROM per_ip WHERE records >= 0.01 * (SELECT sum(records) FROM per_ip)"""

SEQUENCE_FILE_ROUNDTRIP_SQL = f"""WITH {ACCESS_RECORDS_CTE}
SELECT coalesce(session_id, '') AS key, line AS value FROM access_records"""
