"""Results must not depend on the session time zone: all wall times are UTC by construction."""

import pytest

from loglathe.plans import access, forum, radius

from tests.compare import assert_same, duck

CASES = [(access, "access_month_counts"), (access, "access_hour_profile"), (access, "ingest_access_csv"),
         (radius, "radius_session_report"), (radius, "radius_subscriber_hour_profile")]


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_same_answer_in_another_zone(new_york, sf001, module, name):
    assert_same(getattr(module, name)(new_york, sf001), duck(sf001), getattr(module, name.upper() + "_SQL"))


def test_comment_hours_in_another_zone(spark, new_york, sf001):
    got = {r["hour"]: r["comments"] for r in forum.comment_length_by_hour(new_york, sf001).collect()}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = {r["hour"]: r["comments"] for r in forum.comment_length_by_hour(spark, sf001).collect()}
    assert got == want
