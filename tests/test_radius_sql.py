import pytest

from loglathe.plans import radius

from tests.compare import assert_same, duck

NAMES = ["radius_record_framing", "radius_parse_events", "radius_filter_events", "radius_event_counts",
         "radius_pair_sessions", "radius_session_report", "radius_subscriber_hour_profile"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    assert_same(getattr(radius, name)(spark, tables), duck(tables), getattr(radius, name.upper() + "_SQL"))
