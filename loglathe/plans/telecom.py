"""Call and message records, the subscriber register, and subscriber-access joins."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.csv import csv_fields
from loglathe.functions.text import full_match
from loglathe.operators.bloom import build_bloom, filter_members
from loglathe.operators.joins import bucket_of_file, bucketed_table, equi_join, size_checked_broadcast
from loglathe.plans.access import _ip_prefilter, access_records
from loglathe.plans.common import output_or_scratch, write_split_outcome
from loglathe.sources.tables import read_table

CDR_PATTERN = r"[^,]+,([0-9]+),(.*)"


def record_type_label(line: Column) -> Column:
    """The numeric record type without leading zeros, or ``UNKNOWN`` for any other line."""
    digits = F.regexp_extract(line, r"(?d)\A[^,]+,([0-9]+),", 1)
    return F.when(full_match(line, CDR_PATTERN), F.regexp_replace(digits, r"\A0+(?=[0-9])", "")) \
        .otherwise(F.lit("UNKNOWN"))


def record_type_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(record_type_label(F.col("line")).alias("record_type")) \
        .agg(F.count(F.lit(1)).alias("records"))


def cdr_record_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voice call records per numeric record type; unparsable lines under ``UNKNOWN``."""
    return record_type_counts(read_table(spark, tables_dir, "call_records"))


def sms_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMS records (type ``1``) by status, and the non-SMS records as one group."""
    fields = F.split(F.col("line"), ";", -1)
    is_sms = F.coalesce(F.get(fields, 1) == F.lit("1"), F.lit(False))
    status = F.when(is_sms, F.get(fields, 4))
    return read_table(spark, tables_dir, "sms_records").groupBy(is_sms.alias("is_sms"), status.alias("status")) \
        .agg(F.count(F.lit(1)).alias("records"))


SUBSCRIBER_HEADER = "msisdn,name,birth_date"
SUBSCRIBER_COLUMNS = ["file_name", "line_no", "msisdn", "name", "birth_date", "birth_year"]


def parse_subscriber_lines(lines: DataFrame) -> DataFrame:
    """Typed subscriber fields plus ``is_record`` and ``reject_reason``; keeps the line."""
    fields = csv_fields(F.col("line"))
    ok = F.coalesce(fields.isNotNull() & (F.size(fields) == 3) & (F.col("line") != F.lit(SUBSCRIBER_HEADER)),
                    F.lit(False))

    def field(i: int) -> Column:
        v = F.get(fields, i)
        return F.when(ok & (v != F.lit("")), v)

    birth = field(2)
    year = F.regexp_extract(birth, r"\A([0-9]+)-", 1)
    reason = (F.when(F.col("line") == F.lit(SUBSCRIBER_HEADER), F.lit("header"))
              .when(fields.isNull(), F.lit("malformed_csv")).otherwise(F.lit("field_count")))
    return lines.select("file_name", "line_no", "line", ok.alias("is_record"),
                        F.when(~ok, reason).alias("reject_reason"),
                        field(0).alias("msisdn"), field(1).alias("name"), birth.alias("birth_date"),
                        F.when(year != F.lit(""), year.try_cast("int")).alias("birth_year"))


def subscriber_records(lines: DataFrame) -> DataFrame:
    return parse_subscriber_lines(lines).where("is_record").drop("is_record", "reject_reason")


def ingest_subscribers(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed subscriber records and a quarantine from one pass; return the records."""
    out = output_or_scratch(spark, output, "subscribers")
    parsed = parse_subscriber_lines(read_table(spark, tables_dir, "subscribers"))
    records, _ = write_split_outcome(parsed, "is_record", SUBSCRIBER_COLUMNS, ["line", "reject_reason"], out)
    return spark.read.parquet(records).select(*SUBSCRIBER_COLUMNS)


def _subscribers(spark, tables_dir) -> DataFrame:
    return subscriber_records(read_table(spark, tables_dir, "subscribers")) \
        .select("msisdn", "birth_year", F.col("line").alias("subscriber_line"))


def _access(spark, tables_dir, ip: str | None) -> DataFrame:
    lines = read_table(spark, tables_dir, "access_lines")
    if ip is not None:
        lines = _ip_prefilter(lines, ip)
    rec = access_records(lines)
    if ip is not None:
        rec = rec.where(F.col("client_ip") == F.lit(ip))
    return rec.select("access_unit", F.col("line").alias("access_line"))


def subscriber_access_join(spark: SparkSession, tables_dir: str, how: str, ip: str = "100.64.0.1") -> DataFrame:
    """Subscriber records paired with one client IP's access records on subscriber number."""
    subs = _subscribers(spark, tables_dir)
    acc = _access(spark, tables_dir, ip)
    return equi_join(subs, acc, "msisdn", "access_unit", how, ["subscriber_line"], ["access_line"])


def subscriber_access_join_job(spark: SparkSession, subscribers_dir: str, access_dir: str, output: str,
                               how: str, ip: str) -> None:
    """Entry point: subscribers, access records, output folder, join type and client IP."""
    subs = subscriber_records(spark.read.parquet(subscribers_dir)) \
        .select("msisdn", F.col("line").alias("subscriber_line"))
    acc = access_records(_ip_prefilter(spark.read.parquet(access_dir), ip)).where(F.col("client_ip") == ip) \
        .select("access_unit", F.col("line").alias("access_line"))
    equi_join(subs, acc, "msisdn", "access_unit", how, ["subscriber_line"], ["access_line"]) \
        .write.mode("overwrite").parquet(output)


def subscriber_access_join_inner(spark: SparkSession, tables_dir: str, ip: str = "100.64.0.1") -> DataFrame:
    """Matching (subscriber, access record) pairs for one client IP."""
    return subscriber_access_join(spark, tables_dir, "inner", ip)


def subscriber_access_join_left(spark: SparkSession, tables_dir: str, ip: str = "100.64.0.1") -> DataFrame:
    """As the inner join, plus subscribers without a matching record."""
    return subscriber_access_join(spark, tables_dir, "left", ip)


def subscriber_access_join_right(spark: SparkSession, tables_dir: str, ip: str = "100.64.0.1") -> DataFrame:
    """As the inner join, plus access records of unknown subscribers."""
    return subscriber_access_join(spark, tables_dir, "right", ip)


def subscriber_access_join_full(spark: SparkSession, tables_dir: str, ip: str = "100.64.0.1") -> DataFrame:
    """As the inner join, plus unmatched rows of both sides."""
    return subscriber_access_join(spark, tables_dir, "full", ip)


def subscriber_access_join_anti(spark: SparkSession, tables_dir: str, ip: str = "100.64.0.1") -> DataFrame:
    """Only the unmatched rows of both sides."""
    return subscriber_access_join(spark, tables_dir, "anti", ip)


def bloom_subscriber_access_join(spark: SparkSession, tables_dir: str, mode: str = "inner", year: int = 1970,
                                 n: int = 100000, p: float = 0.01, output: str | None = None) -> DataFrame:
    """Subscribers born before ``year`` joined with all access records.

    A Bloom filter of the kept subscriber numbers is built and stored; in
    ``inner`` and ``left`` modes access records that miss it are dropped
    before the join shuffle. Other modes must keep unmatched access rows, so
    the filter is not applied there and the result is the plain join.
    """
    subs = _subscribers(spark, tables_dir).where(F.col("birth_year") < F.lit(year))
    acc = _access(spark, tables_dir, None)
    out = output_or_scratch(spark, output, "subscriber_bloom")
    bloom = build_bloom(subs, "msisdn", n, p, out)
    if mode in ("inner", "left"):
        acc = filter_members(spark, acc, "access_unit", bloom)
    return equi_join(subs, acc, "msisdn", "access_unit", mode, ["subscriber_line"], ["access_line"])


def bloom_subscriber_access_join_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full-mode Bloom join (no pre-filter is safe there)."""
    return bloom_subscriber_access_join(spark, tables_dir, "full")


MAX_BROADCAST_SUBSCRIBERS = 2_000_000


def latest_subscriber_per_number(subs: DataFrame) -> DataFrame:
    """One register row per msisdn: the one with the greatest (file_name, line_no)."""
    return subs.where(F.col("msisdn").isNotNull()).groupBy("msisdn").agg(
        F.max(F.struct("file_name", "line_no", "name", "birth_date")).alias("_s")) \
        .select("msisdn", F.col("_s.name").alias("name"), F.col("_s.birth_date").alias("birth_date"))


def replicated_access_enrich(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    """Access records with their subscriber's name and birth date from the register.

    The register, reduced to one row per number, is broadcast when its row
    count is proven below a bound; otherwise the planner shuffles both sides.
    """
    dim = latest_subscriber_per_number(subscriber_records(read_table(spark, tables_dir, "subscribers")))
    dim = size_checked_broadcast(dim, MAX_BROADCAST_SUBSCRIBERS)
    fact = access_records(read_table(spark, tables_dir, "access_lines"))
    joined = fact.join(dim, fact["access_unit"] == dim["msisdn"], how)
    return joined.select("file_name", "line_no", F.col("line").alias("access_line"), "name", "birth_date")


def replicated_access_enrich_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access records enriched from the register; records of unknown subscribers dropped."""
    return replicated_access_enrich(spark, tables_dir, "inner")


def replicated_access_enrich_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access records enriched from the register; records of unknown subscribers kept."""
    return replicated_access_enrich(spark, tables_dir, "left")


def copartition(spark: SparkSession, tables_dir: str, buckets: int = 10, output: str | None = None) -> tuple[str, str]:
    """Store subscribers and access records as tables bucketed and sorted on the subscriber number."""
    out = output_or_scratch(spark, output, "copartitioned")
    tag = uuid.uuid4().hex[:10]
    subs = subscriber_records(read_table(spark, tables_dir, "subscribers")) \
        .select("file_name", "line_no", "msisdn", F.col("line").alias("subscriber_line"))
    acc = access_records(read_table(spark, tables_dir, "access_lines")) \
        .select("file_name", "line_no", "access_unit", F.col("line").alias("access_line"))
    s_name = bucketed_table(subs, "msisdn", buckets, f"subscribers_by_msisdn_{tag}", out + "/subscribers")
    a_name = bucketed_table(acc, "access_unit", buckets, f"access_by_unit_{tag}", out + "/access")
    return s_name, a_name


def copartition_tables(spark: SparkSession, tables_dir: str, buckets: int = 10,
                       output: str | None = None) -> DataFrame:
    """Write both bucketed tables; return every record with the bucket it was written to."""
    s_name, a_name = copartition(spark, tables_dir, buckets, output)
    s = spark.table(s_name).select(F.lit("subscribers").alias("source"), "file_name", "line_no",
                                   F.col("msisdn").alias("join_key"), bucket_of_file().alias("bucket"))
    a = spark.table(a_name).select(F.lit("access").alias("source"), "file_name", "line_no",
                                   F.col("access_unit").alias("join_key"), bucket_of_file().alias("bucket"))
    return s.unionByName(a)


def copartitioned_join(spark: SparkSession, s_name: str, a_name: str, how: str) -> DataFrame:
    """Join the two bucketed tables on subscriber number with a merge join over matching buckets.

    Both tables carry the same bucket spec on the join key, so the sort-merge
    join reads bucket ``i`` of each side in task ``i`` with no exchange; the
    merge hint keeps the planner from broadcasting a side instead.
    """
    s = spark.table(s_name)
    a = spark.table(a_name).hint("merge")
    return s.join(a, s["msisdn"] == a["access_unit"], how).select("subscriber_line", "access_line")


def copartitioned_join_inner(spark: SparkSession, tables_dir: str, buckets: int = 10) -> DataFrame:
    """Inner join of the co-bucketed subscriber and access tables."""
    s_name, a_name = copartition(spark, tables_dir, buckets)
    return copartitioned_join(spark, s_name, a_name, "inner")


def copartitioned_join_full(spark: SparkSession, tables_dir: str, buckets: int = 10) -> DataFrame:
    """Full outer join of the co-bucketed subscriber and access tables."""
    s_name, a_name = copartition(spark, tables_dir, buckets)
    return copartitioned_join(spark, s_name, a_name, "full")


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = 7, partitions: int = 10,
                 output: str | None = None) -> DataFrame:
    """Write every message record line in a seeded random order, as ``partitions`` files."""
    from loglathe.operators.ordering import shuffle_rows as seeded_shuffle

    from loglathe.session import checkpoint_root

    lines = read_table(spark, tables_dir, "sms_records")
    checkpoint_root(spark)
    shuffled = seeded_shuffle(lines, seed, [F.col("file_name"), F.col("line_no")], partitions).checkpoint()
    out = output_or_scratch(spark, output, "sms_shuffled")
    shuffled.select(F.col("line").alias("value")).write.mode("overwrite").text(out)
    return shuffled.select("file_name", "line_no", "line")


# Reference SQL (DuckDB) stating what the call, message, subscriber and join queries return.
CDR_RECORD_TYPE_COUNTS_SQL = """SELECT CASE WHEN regexp_full_match(line, '[^,]+,([0-9]+),(.*)')
       THEN CAST(CAST(regexp_extract(line, '^[^,]+,([0-9]+),', 1) AS HUGEINT) AS VARCHAR) ELSE 'UNKNOWN' END
       AS record_type, count(*) AS records
FROM call_records GROUP BY 1"""

SMS_STATUS_COUNTS_SQL = """WITH f AS (SELECT string_split(line, ';') AS p FROM sms_records)
SELECT coalesce(len(p) >= 2 AND p[2] = '1', false) AS is_sms,
       CASE WHEN len(p) >= 2 AND p[2] = '1' AND len(p) >= 5 THEN p[5] END AS status, count(*) AS records
FROM f GROUP BY 1, 2"""

_SUB_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def _sub_unquote(x: str) -> str:
    return f"""(CASE WHEN starts_with({x}, '"') THEN replace({x}[2:-2], '""', '"') ELSE {x} END)"""


SUBSCRIBER_RECORDS_CTE = f"""sub_parsed AS (
  SELECT file_name, line_no, line,
         regexp_full_match(line, '{_SUB_FIELD},{_SUB_FIELD},{_SUB_FIELD}') AND line <> 'msisdn,name,birth_date' AS ok,
         regexp_extract(line, '^{_SUB_FIELD},{_SUB_FIELD},{_SUB_FIELD}$', ['a', 'b', 'c']) AS f
  FROM subscribers
), sub_fields AS (
  SELECT file_name, line_no, line, nullif({_sub_unquote("f.a")}, '') AS msisdn, nullif({_sub_unquote("f.b")}, '') AS name,
         nullif({_sub_unquote("f.c")}, '') AS birth_date
  FROM sub_parsed WHERE ok
), subscriber_records AS (
  SELECT *, CASE WHEN regexp_matches(birth_date, '^[0-9]+-') THEN TRY_CAST(regexp_extract(birth_date, '^([0-9]+)-', 1) AS INTEGER) END AS birth_year
  FROM sub_fields
)"""

INGEST_SUBSCRIBERS_SQL = f"""WITH {SUBSCRIBER_RECORDS_CTE}
SELECT file_name, line_no, msisdn, name, birth_date, birth_year FROM subscriber_records"""


def _join_sql(how: str, ip_filter: bool = True, subscriber_filter: str = "TRUE") -> str:
    from loglathe.plans.access import ACCESS_RECORDS_CTE

    acc_where = "client_ip = '100.64.0.1'" if ip_filter else "TRUE"
    head = f"""WITH {ACCESS_RECORDS_CTE}, {SUBSCRIBER_RECORDS_CTE},
s AS (SELECT msisdn, line AS subscriber_line FROM subscriber_records WHERE {subscriber_filter}),
a AS (SELECT access_unit, line AS access_line FROM access_records WHERE {acc_where})
"""
    if how == "anti":
        return head + """SELECT subscriber_line, NULL AS access_line FROM s
  WHERE msisdn IS NULL OR msisdn NOT IN (SELECT access_unit FROM a WHERE access_unit IS NOT NULL)
UNION ALL
SELECT NULL AS subscriber_line, access_line FROM a
  WHERE access_unit IS NULL OR access_unit NOT IN (SELECT msisdn FROM s WHERE msisdn IS NOT NULL)"""
    kind = {"inner": "INNER", "left": "LEFT", "right": "RIGHT", "full": "FULL OUTER"}[how]
    return head + f"SELECT subscriber_line, access_line FROM s {kind} JOIN a ON s.msisdn = a.access_unit"


SUBSCRIBER_ACCESS_JOIN_INNER_SQL = _join_sql("inner")
SUBSCRIBER_ACCESS_JOIN_LEFT_SQL = _join_sql("left")
SUBSCRIBER_ACCESS_JOIN_RIGHT_SQL = _join_sql("right")
SUBSCRIBER_ACCESS_JOIN_FULL_SQL = _join_sql("full")
SUBSCRIBER_ACCESS_JOIN_ANTI_SQL = _join_sql("anti")
BLOOM_SUBSCRIBER_ACCESS_JOIN_SQL = _join_sql("inner", False, "birth_year < 1970")
BLOOM_SUBSCRIBER_ACCESS_JOIN_FULL_SQL = _join_sql("full", False, "birth_year < 1970")
COPARTITIONED_JOIN_INNER_SQL = _join_sql("inner", False)
COPARTITIONED_JOIN_FULL_SQL = _join_sql("full", False)


def _enrich_sql(how: str) -> str:
    from loglathe.plans.access import ACCESS_RECORDS_CTE

    return f"""WITH {ACCESS_RECORDS_CTE}, {SUBSCRIBER_RECORDS_CTE},
d AS (SELECT msisdn, arg_max(name, (file_name, line_no)) AS name, arg_max(birth_date, (file_name, line_no)) AS birth_date
      FROM subscriber_records WHERE msisdn IS NOT NULL GROUP BY 1)
SELECT a.file_name, a.line_no, a.line AS access_line, d.name, d.birth_date
FROM access_records a {how} JOIN d ON a.access_unit = d.msisdn"""


REPLICATED_ACCESS_ENRICH_INNER_SQL = _enrich_sql("INNER")
REPLICATED_ACCESS_ENRICH_LEFT_SQL = _enrich_sql("LEFT")

SHUFFLE_ROWS_SQL = "SELECT file_name, line_no, line FROM sms_records"


def call_records(lines: DataFrame) -> DataFrame:
    """Voice call records with a numeric type, a valid start time and seven fields, typed."""
    from loglathe.functions.csv import decimal_integer
    from loglathe.functions.time import compact_time

    fields = F.split(F.col("line"), ",", -1)
    staged = lines.select("file_name", "line_no", record_type_label(F.col("line")).alias("record_type"),
                          fields.alias("_f"))
    valid = (F.col("record_type") != F.lit("UNKNOWN")) & (F.size("_f") == 7)
    return staged.where(valid).select(
        "file_name", "line_no", "record_type", F.get("_f", 0).alias("cdr_id"),
        compact_time(F.get("_f", 2)).alias("start_time"), F.get("_f", 3).alias("calling"),
        F.get("_f", 4).alias("called"), decimal_integer(F.get("_f", 5)).alias("duration"),
        F.get("_f", 6).alias("cell_id"))


def cdr_daily_volume_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and total duration per UTC day of call start and numeric record type."""
    calls = call_records(read_table(spark, tables_dir, "call_records")).where(F.col("start_time").isNotNull())
    return calls.groupBy(F.to_date("start_time").alias("day"), "record_type").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("duration_seconds"))


def sms_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMS records per delivery day (the day folder of their file) and status."""
    fields = F.split(F.col("line"), ";", -1)
    day = F.try_to_date(F.regexp_extract("file_name", r"/([0-9]{8})/", 1), "yyyyMMdd")
    sms = read_table(spark, tables_dir, "sms_records").where(F.get(fields, 1) == F.lit("1"))
    return sms.groupBy(day.alias("day"), F.get(fields, 4).alias("status")).agg(F.count(F.lit(1)).alias("records"))


CDR_DAILY_VOLUME_BY_TYPE_SQL = """WITH c AS (
  SELECT string_split(line, ',') AS f,
         CASE WHEN regexp_full_match(line, '[^,]+,([0-9]+),(.*)')
              THEN CAST(CAST(regexp_extract(line, '^[^,]+,([0-9]+),', 1) AS HUGEINT) AS VARCHAR) END AS record_type
  FROM call_records
), t AS (
  SELECT record_type,
         CASE WHEN regexp_full_match(f[3], '[0-9]{14}') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS start_time,
         CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS duration
  FROM c WHERE record_type IS NOT NULL AND len(f) = 7
)
SELECT CAST(start_time AS DATE) AS day, record_type, count(*) AS calls, CAST(sum(duration) AS BIGINT) AS duration_seconds
FROM t WHERE start_time IS NOT NULL GROUP BY 1, 2"""

SMS_STATUS_BY_DAY_SQL = """WITH s AS (SELECT file_name, string_split(line, ';') AS f FROM sms_records)
SELECT try_strptime(regexp_extract(file_name, '/([0-9]{8})/', 1), '%Y%m%d')::DATE AS day,
       CASE WHEN len(f) >= 5 THEN f[5] END AS status, count(*) AS records
FROM s WHERE len(f) >= 2 AND f[2] = '1' GROUP BY 1, 2"""
