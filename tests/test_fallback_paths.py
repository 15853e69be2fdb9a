"""The exact paths taken beyond a broadcast or listing bound give the same answers."""

import tempfile

from pyspark.sql import functions as F

from loglathe.operators import joins
from loglathe.operators.bloom import build_bloom, filter_members
from loglathe.plans import telecom


def test_bloom_member_filter_join_probe(spark):
    members = spark.createDataFrame([(str(i),) for i in range(0, 2000, 2)], "m string")
    bloom = build_bloom(members, "m", 1000, 0.01, tempfile.mkdtemp(prefix="bloom-"))
    probe = spark.createDataFrame([(str(i), i) for i in range(2000)], "k string, n int")
    small = {r["n"] for r in filter_members(spark, probe, "k", bloom).collect()}
    large = {r["n"] for r in filter_members(spark, probe, "k", bloom, max_broadcast_bytes=0).collect()}
    assert small == large
    assert set(range(0, 2000, 2)) <= small
    assert len(small) - 1000 <= 1000 * 0.01 * 4 + 5


def test_enrich_without_broadcast_gives_same_rows(spark, sf001, monkeypatch):
    small = sorted(map(tuple, telecom.replicated_access_enrich_left(spark, sf001).collect()), key=repr)
    monkeypatch.setattr(telecom, "MAX_BROADCAST_SUBSCRIBERS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = sorted(map(tuple, telecom.replicated_access_enrich_left(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert small == big


def test_row_count_bound(spark):
    df = spark.range(10)
    assert joins.row_count_at_most(df, 10) and not joins.row_count_at_most(df, 9)
    assert joins.size_checked_broadcast(df.where(F.col("id") < 3), 5) is not None
