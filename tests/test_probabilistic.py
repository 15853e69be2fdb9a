"""Bloom filters, sampling and generation: checked against exact counts and stated bounds."""

import collections
import math
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglathe.operators.bloom import bloom_size, build_bloom, load_bloom, rows_with_member_token
from loglathe.functions.text import whitespace_tokens
from loglathe.plans import forum

from tests import forum_oracle as O


def test_bloom_sizes():
    m, k = bloom_size(1520, 0.01)
    assert m == math.floor(-1520 * math.log(0.01) / math.log(2) ** 2)
    assert k == round(m / 1520 * math.log(2))


def test_bloom_no_false_negatives_and_few_false_hits(spark, sf001):
    words = spark.read.parquet(f"{sf001}/word_list.parquet")
    path = tempfile.mkdtemp(prefix="bloom-")
    bloom = build_bloom(words, "word", words.select("word").distinct().count(), 0.01, path)
    loaded = load_bloom(spark, path)
    assert (loaded.num_bits, loaded.num_hashes) == (bloom.num_bits, bloom.num_hashes)
    members = {r[0] for r in words.select("word").distinct().collect()}
    probes = spark.createDataFrame([(w,) for w in members] + [(f"zz-not-a-word-{i}",) for i in range(5000)], "t string")
    hit = rows_with_member_token(spark, probes, F.array(F.col("t")), loaded).collect()
    hits = {r[0] for r in hit}
    assert members <= hits
    false_hits = len(hits - members)
    assert false_hits <= 5000 * 0.01 * 3 + 10


def test_bloom_join_probe_path_matches_broadcast(spark, sf001):
    words = spark.read.parquet(f"{sf001}/word_list.parquet")
    bloom = build_bloom(words, "word", 1500, 0.01, tempfile.mkdtemp(prefix="bloom-"))
    texts = spark.createDataFrame([("a Kelpo b",), ("nothing here",), ("",)], "text string")
    a = {r[0] for r in rows_with_member_token(spark, texts, whitespace_tokens(F.col("text")), bloom).collect()}
    b = {r[0] for r in rows_with_member_token(spark, texts, whitespace_tokens(F.col("text")), bloom,
                                              max_broadcast_bytes=0).collect()}
    assert a == b and "a Kelpo b" in a


def test_bloom_comment_filter_bound(spark, sf001):
    words = {r["word"] for r in pq.read_table(f"{sf001}/word_list.parquet").to_pylist()}
    comments = O.rows(sf001, "forum_comments")
    kept = {(r[0], r[1]) for r in forum.bloom_comment_filter(spark, sf001).collect()}
    allowed = 10.0
    true_hits = set()
    for c in comments:
        if c["text"] is None:
            continue
        toks = set(re.split(r"\s+", c["text"])) - {""}
        key = (c["file_name"], c["line_no"])
        if toks & words:
            true_hits.add(key)
            assert key in kept
        else:
            allowed += 1 - (1 - 2 * 0.01) ** len(toks)
    assert len(kept - true_hits) <= allowed


def test_sample_bounds_and_repeatability(spark, sf001):
    n = len(O.rows(sf001, "forum_comments"))
    for pct in (0.5, 10.0):
        q = pct / 100
        a = forum.comment_sample(spark, sf001, pct, 7).collect()
        b = forum.comment_sample(spark, sf001, pct, 7).collect()
        assert sorted(a) == sorted(b)
        assert abs(len(a) - n * q) <= 4 * math.sqrt(n * q * (1 - q)) + 1
        assert len({(r[0], r[1]) for r in a}) == len(a)


def test_generated_comments_distribution(spark, sf001):
    gen = forum.generate_random_comments(spark, sf001, 4, 2500, 7)
    rows = gen.collect()
    assert len(rows) == 10000
    assert sorted(rows) == sorted(forum.generate_random_comments(spark, sf001, 4, 2500, 7).collect())
    words = [r["word"] for r in pq.read_table(f"{sf001}/word_list.parquet").to_pylist()]
    vocab = set(words)
    for col, hi in (("id", 10 ** 9), ("post_id", 10 ** 8), ("user_id", 10 ** 6), ("score", 15000)):
        tenth = collections.Counter(min(9, r[col] * 10 // hi) for r in rows)
        assert all(500 <= tenth[i] <= 1500 for i in range(10)), (col, tenth)
    import datetime as dt
    lo, end = dt.datetime(2010, 1, 1), dt.datetime(2024, 7, 1)
    span = (end - lo).total_seconds() * 1000
    assert all(lo <= r["creation_date"] < end for r in rows)
    tenth = collections.Counter(min(9, int((r["creation_date"] - lo).total_seconds() * 1000 * 10 // span)) for r in rows)
    assert all(500 <= tenth[i] <= 1500 for i in range(10))
    assert all(r["text"].endswith(" ") for r in rows)
    clean = [w for w in vocab if " " not in w]
    assert clean
    counts = collections.Counter()
    for r in rows:
        n, rest = 0, r["text"]
        while rest:
            for w in sorted(vocab, key=len, reverse=True):
                if rest.startswith(w + " "):
                    rest = rest[len(w) + 1:]
                    n += 1
                    break
            else:
                raise AssertionError(f"not made of listed words: {r['text']!r}")
        counts[n] += 1
    assert all(200 <= counts[i] <= 500 for i in range(1, 31)), counts


def test_generator_join_path_equals_inlined_words(spark, sf001, monkeypatch):
    words = spark.read.parquet(f"{sf001}/word_list.parquet")
    inlined = sorted(forum.random_comments(spark, words, 2, 300, 11).collect())
    monkeypatch.setattr(forum, "MAX_BROADCAST_WORDS", 10)
    joined = sorted(forum.random_comments(spark, words, 2, 300, 11).collect())
    assert inlined == joined


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_subscribers_within_five_percent(spark, request, which):
    from loglathe.plans import access

    tables = request.getfixturevalue(which)
    records = access.access_records(spark.read.parquet(f"{tables}/access_lines.parquet"))
    exact = {r[0]: r[1] for r in records.groupBy("called_st_id").agg(F.count_distinct("access_unit")).collect()}
    approx = {r["apn"]: r["subscribers"] for r in access.access_distinct_subscribers_by_apn(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    for apn, n in exact.items():
        assert abs(approx[apn] - n) <= 0.05 * n, (apn, approx[apn], n)
