"""Input that is rare in practice but allowed: very long fields, odd bytes in values, repeated rows."""

from pyspark.sql import functions as F

from loglathe.functions.csv import csv_fields
from loglathe.functions.time import hour_text, iso_text
from loglathe.functions.xml import is_xml_row, xml_row_struct
from loglathe.operators.bloom import build_bloom, rows_with_member_token
from loglathe.plans.lines import scan_by_path
from loglathe.plans.radius import parse_events, report_rows


def test_long_quoted_fields_parse(spark):
    long = "x" * 200_000 + '""' * 1000
    row = spark.createDataFrame([(f'a,"{long}",b',)], "line string").select(csv_fields(F.col("line")).alias("f")).first()
    assert row.f == ["a", long.replace('""', '"'), "b"]


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        time = F.lit("2024-03-10 02:30:00.05").cast("timestamp_ntz")
        row = spark.range(1).select(hour_text(time), iso_text(time)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("02", "2024-03-10T02:30:00.050")


def test_a_carriage_return_does_not_start_an_attribute(spark):
    # A made-up record whose Class value holds a carriage return.
    record = "Mon, 01 Jan 2024 10:05:00\n\tAcct-Session-Id = good\n\tClass = x\r\tAcct-Session-Id = other\n"
    rows = spark.createDataFrame([("f", 1, record)], "file_name string, line_no long, record string")
    assert [r.session_id for r in parse_events(rows).collect()] == ["good"]


def test_rows_may_have_an_end_tag(spark):
    lines = ['<row Id="2"></row>', '<row Id="3" />', '<row Id="4">text</row>', '<row Id="5"><a/></row>']
    parsed = spark.createDataFrame([(x,) for x in lines], "line string").withColumn(
        "x", xml_row_struct(F.col("line"), ["Id"]))
    kept = parsed.where(is_xml_row(F.col("line"), F.col("x"))).select("x._Id").collect()
    assert [r[0] for r in kept] == ["2", "3"]


def test_paths_with_spaces_and_percent_signs_match(spark, tmp_path):
    folder = tmp_path / "a b%41+c"
    folder.mkdir()
    (folder / "x y.txt").write_text("one\n")
    rows = scan_by_path(spark, str(folder), r"x y\.txt").collect()
    assert [(r.file_name, r.line) for r in rows] == [("x y.txt", "one")]


def test_both_bloom_paths_keep_repeated_rows(spark, tmp_path):
    words = spark.createDataFrame([("apple",), ("pear",)], "word string")
    bloom = build_bloom(words, "word", 2, 0.01, str(tmp_path / "bloom"))
    rows = spark.createDataFrame([("an apple pear",)] * 3 + [("none",)], "text string")
    tokens = F.split("text", " ")
    found = [rows_with_member_token(spark, rows, tokens, bloom, most).count() for most in (1 << 20, 0)]
    assert found == [3, 3]


def test_report_values_keep_commas_and_times(spark):
    session = spark.createDataFrame(
        [("s", 0, 1704103500, "ip", "a,b", "nas", "1", "2", "m", False)],
        "session_id string, start_epoch long, stop_epoch long, ip string, unit string, nas_identifier string, "
        "input_octets string, output_octets string, msisdn string, derived_stop boolean").withColumn(
        "start_epoch", F.nullif("start_epoch", F.lit(0)))
    row = report_rows(session, 0, 1 << 40).first()
    assert (row.START_TIME, row.STOP_TIME, row.UNIT, row.SESSION_ID) == ("NA", "01/01/2024 10:05:00", "a,b", "s")
