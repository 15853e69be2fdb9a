"""Text-file sources: line numbers and offsets must not depend on how files are split."""

import gzip
import os
import random
import tempfile
import time

import pytest

from loglathe.plans import lines as line_jobs
from loglathe.sources import delimited, text_files

from tests.plan_tools import names, nodes, scan_metric

# Made-up text files with empty lines, a long line and a missing final newline case.
FILES = {
    "iac/20240201/a.csv": ["first", "", "x" * 300, "b,c", "", "last line"],
    "iac/20240209/b.csv": ["", "", "only"],
    "other/c.csv": [f"row {i} " + "y" * (i % 50) for i in range(400)],
    "iac/20240203/empty_end.csv": ["a", ""],
}


@pytest.fixture(scope="module")
def folder():
    root = tempfile.mkdtemp(prefix="loglathe-text-")
    now = time.time()
    for i, (name, rows) in enumerate(FILES.items()):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(r + "\n" for r in rows))
        os.utime(path, (now - i * 86400 * 10, now - i * 86400 * 10))
        with gzip.open(_gz_path(root, name), "wb") as fh:
            fh.write("".join(r + "\n" for r in rows).encode())
    return root


def _gz_path(root, name):
    path = os.path.join(root + "-gz", name + ".gz")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def expected_lines(names=None):
    return sorted((n, i + 1, line) for n, rows in FILES.items() if names is None or n in names
                  for i, line in enumerate(rows))


@pytest.mark.parametrize("split_bytes", [64, 1 << 20])
def test_line_numbers_any_split(spark, folder, split_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = sorted(tuple(r) for r in text_files.read_text_lines(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected_lines()


def test_capped_plain_and_gzip_agree(spark, folder):
    plain = sorted(tuple(r) for r in line_jobs.read_lines_capped(spark, folder, 20).collect())
    gz = sorted((n[:-3], i, l) for n, i, l in line_jobs.read_lines_capped(spark, folder + "-gz", 20).collect())
    want = [r for r in expected_lines() if len(r[2].encode()) + 1 < 20]
    assert plain == want and gz == want


def test_first_last(spark, folder):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = {r[0]: (r[1], r[2]) for r in line_jobs.file_first_last_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {n: (next((x for x in rows if x != ""), None), rows[-1]) for n, rows in FILES.items()}
    assert got == want


def brute_records(text: str, delim: str):
    out, pos = [], 0
    data = text.encode()
    d = delim.encode()
    while True:
        j = data.find(d, pos)
        if j < 0:
            if pos < len(data):
                out.append((pos, data[pos:].decode()))
            return out
        out.append((pos, data[pos:j].decode()))
        pos = j + len(d)


@pytest.fixture(scope="module")
def newline_runs():
    """Made-up texts with runs of 1 to 5 newlines, with and without a newline at the end, plain and gzipped."""
    rng, root, texts = random.Random(7), tempfile.mkdtemp(prefix="loglathe-runs-"), {}
    for number, ending in enumerate(["", "\n", "\n\n", "\n\n\n", "ab", "aba"]):
        text = "".join(rng.choice(["record ü", "a", "ba", "abab", "x" * 30]) + "\n" * rng.choice([0, 1, 2, 3, 5])
                       for _ in range(100)) + ending
        texts[f"{number}.txt"] = texts[f"{number}.txt.gz"] = text
    texts |= {"empty.txt": "", "newlines.txt": "\n" * 377, "one.txt": "no end", "long.txt": "y" * 900 + "\n\nz"}
    for name, text in texts.items():
        with (gzip.open if name.endswith("gz") else open)(os.path.join(root, name), "wb") as fh:
            fh.write(text.encode())
    return root, texts


@pytest.mark.parametrize("delimiter", ["\n\n", "aba", "\n", "ü\n\n\n"])
@pytest.mark.parametrize("split_bytes", [50, 97, 1_000_000])
def test_delimited_records_do_not_depend_on_splits(spark, newline_runs, split_bytes, delimiter):
    root, texts = newline_runs
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = sorted(tuple(r) for r in delimited.read_delimited_records(spark, root, delimiter).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    last = delimiter[-1]  # the reader does not tell whether a compressed file ends with it
    texts = {name: text + last if name.endswith("gz") and not text.endswith(last)
             and (last == "\n" or (text + last).endswith(delimiter)) else text for name, text in texts.items()}
    assert got == sorted((name, *record) for name, text in texts.items() for record in brute_records(text, delimiter))


def test_line_numbers_need_no_shuffle_of_text(spark, folder):
    lines = text_files.read_text_lines(spark, folder)
    assert len(lines.collect()) == len(expected_lines())
    assert "BroadcastHashJoin" in names(lines)
    assert "value" not in str([n.output().toString() for n in nodes(lines) if n.nodeName() == "Exchange"])


def test_path_filter_opens_only_matching_files(spark, folder):
    df = line_jobs.scan_by_path(spark, folder, r"iac/2024020[1-7]/.*")
    got = sorted(tuple(r) for r in df.collect())
    assert got == expected_lines({"iac/20240201/a.csv", "iac/20240203/empty_end.csv"})
    scan = text_files.scan_files(spark, folder, path_regex=r"iac/2024020[1-7]/.*")
    scan.collect()
    assert scan_metric(scan, "numFiles") == 2


def test_age_filter_is_strict(spark, folder):
    import datetime as dt
    today = dt.datetime.now(dt.timezone.utc).date().isoformat()
    older = {r[0] for r in line_jobs.scan_by_age(spark, folder, today, older_than=10).collect()}
    newer = {r[0] for r in line_jobs.scan_by_age(spark, folder, today, newer_than=10).collect()}
    exactly = {r[0] for r in line_jobs.scan_by_age(spark, folder, today, older_than=9, newer_than=11).collect()}
    names = list(FILES)
    assert names[1] not in older and names[1] not in newer and names[1] in exactly
    assert names[0] in newer and names[2] in older


def test_pattern_query_distinct(spark, folder):
    got = sorted(r[0] for r in line_jobs.pattern_query(spark, folder, r"iac/.*", r".*").collect())
    want = sorted({l for n, rows in FILES.items() if n.startswith("iac/") for l in rows})
    assert got == want
