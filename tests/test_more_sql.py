from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loglathe.plans import index, lines, telecom

from tests.compare import assert_same, duck

CASES = [
    (telecom, "cdr_record_type_counts"), (telecom, "sms_status_counts"), (telecom, "ingest_subscribers"),
    (telecom, "subscriber_access_join_inner"), (telecom, "subscriber_access_join_left"),
    (telecom, "subscriber_access_join_right"), (telecom, "subscriber_access_join_full"),
    (telecom, "subscriber_access_join_anti"), (telecom, "bloom_subscriber_access_join"),
    (telecom, "bloom_subscriber_access_join_full"), (telecom, "replicated_access_enrich_inner"),
    (telecom, "replicated_access_enrich_left"), (telecom, "copartitioned_join_inner"),
    (telecom, "copartitioned_join_full"), (telecom, "shuffle_rows"),
    (index, "access_lookup_scan"), (index, "access_index_build"), (index, "access_index_fetch"),
    (index, "access_indexed_lookup"),
    (lines, "read_key_value"), (lines, "grep_lines"),
    (telecom, "cdr_daily_volume_by_type"), (telecom, "sms_status_by_day"),
]


def access_files(tables: str, root: Path) -> str:
    """The access lines as the folder of text files that they stand for."""
    lines = pq.read_table(f"{tables}/access_lines.parquet").to_pandas().sort_values("line_no")
    for name, rows in lines.groupby("file_name"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes("".join(line + "\n" for line in rows["line"]).encode())
    return str(root)


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, tmp_path, which, module, name):
    tables = request.getfixturevalue(which)
    sql = getattr(module, name.upper() + "_SQL")
    source = access_files(tables, tmp_path) if name == "access_indexed_lookup" else tables
    assert_same(getattr(module, name)(spark, source), duck(tables), sql)
