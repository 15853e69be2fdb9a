import pytest

from loglathe.plans import access

from tests.compare import assert_same, duck

CASES = [
    ("ingest_access_csv", access.INGEST_ACCESS_CSV_SQL),
    ("access_ingest_counts", access.ACCESS_INGEST_COUNTS_SQL),
    ("access_hour_profile", access.ACCESS_HOUR_PROFILE_SQL),
    ("access_month_counts", access.ACCESS_MONTH_COUNTS_SQL),
    ("access_stop_time_sort", access.ACCESS_STOP_TIME_SORT_SQL),
    ("access_anonymize", access.ACCESS_ANONYMIZE_SQL),
    ("access_apn_bins", access.ACCESS_APN_BINS_SQL),
    ("access_daily_bytes_by_apn", access.ACCESS_DAILY_BYTES_BY_APN_SQL),
    ("top_subscribers_by_traffic", access.TOP_SUBSCRIBERS_BY_TRAFFIC_SQL),
    ("access_heavy_client_ips", access.ACCESS_HEAVY_CLIENT_IPS_SQL),
    ("sequence_file_roundtrip", access.SEQUENCE_FILE_ROUNDTRIP_SQL),
    ("write_delimited_text", access.WRITE_DELIMITED_TEXT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same(getattr(access, name)(spark, tables), duck(tables), sql)
