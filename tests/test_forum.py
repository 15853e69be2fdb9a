import collections
import math

import pytest

from loglathe.plans import forum

from tests import forum_oracle as O


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _key(r):
    return tuple(r)


@pytest.mark.parametrize("name,table", [("ingest_forum_users", "forum_users"), ("ingest_forum_posts", "forum_posts"),
                                        ("ingest_forum_comments", "forum_comments")])
def test_ingest_matches_xml_parser(spark, tables, name, table):
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in getattr(forum, name)(spark, tables).collect()}
    want = {(r["file_name"], r["line_no"]): r for r in O.rows(tables, table)}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        for col in g:
            assert g[col] == w[col], (k, col, g[col], w[col])


def test_state_counts_and_reputation(spark, tables):
    users = O.rows(tables, "forum_users")
    counts = collections.Counter(O.state_label(u["location"]) for u in users)
    got = {r["label"]: r["users"] for r in forum.user_state_counts(spark, tables).collect()}
    assert got == dict(counts)
    reps = collections.defaultdict(list)
    for u in users:
        reps[O.state_label(u["location"])].append(u["reputation"])
    for r in forum.user_state_reputation(spark, tables).collect():
        vals = [v for v in reps[r["label"]] if v is not None]
        assert r["users"] == len(reps[r["label"]])
        assert O.isclose(r["average_reputation"], sum(vals) / len(vals) if vals else None)
        assert r["max_reputation"] == (max(vals) if vals else None)


def test_users_by_access_year(spark, tables):
    want = sorted((u["file_name"], u["line_no"], u["last_access_date"].year, u["id"])
                  for u in O.rows(tables, "forum_users") if u["last_access_date"] is not None)
    assert sorted(tuple(r) for r in forum.users_by_access_year(spark, tables).collect()) == want


def test_posts_by_tag_bins(spark, tables):
    import re
    want = set()
    for p in O.rows(tables, "forum_posts"):
        tags = {t.lower() for t in re.findall(r"<([^<>]*)>", p["tags"] or "")}
        for t in ["hadoop", "hive", "pig", "hbase"]:
            if t in tags:
                want.add((p["file_name"], p["line_no"], f"{t}-tag"))
        if p["body"] is not None and "hadoop" in p["body"].lower():
            want.add((p["file_name"], p["line_no"], "hadoop-post"))
    got = [tuple(r) for r in forum.posts_by_tag_bins(spark, tables).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_activity_bins(spark, tables):
    want = O.activity(tables)
    got = {r["user_id"]: (r["posts"], r["reputation"], r["bin"]) for r in forum.user_activity_bins(spark, tables).collect()}
    assert got == want
    per_bin = collections.defaultdict(list)
    for n, rep, b in want.values():
        per_bin[b].append(rep)
    for r in forum.reputation_by_activity_bin(spark, tables).collect():
        vals = [v for v in per_bin[r["bin"]] if v is not None]
        assert r["users"] == len(per_bin[r["bin"]])
        assert O.isclose(r["average_reputation"], sum(vals) / len(vals) if vals else None)


def test_reputation_bins(spark, tables):
    want = {uid: (n, rep, "below" if rep < 5000 else "above") for uid, (n, rep, _) in O.activity(tables).items()
            if rep is not None}
    got = {r["user_id"]: (r["posts"], r["reputation"], r["bin"]) for r in forum.user_reputation_bins(spark, tables).collect()}
    assert got == want


def _comment_tuple(c):
    return (c["id"], c["score"], c["text"], c["creation_date"], c["user_id"])


def _sort_key(t):
    return tuple((v is not None, v) for v in t)


def test_post_comment_nesting(spark, tables):
    by_post = collections.defaultdict(list)
    for c in O.rows(tables, "forum_comments"):
        if c["post_id"] is not None:
            by_post[c["post_id"]].append(_comment_tuple(c))
    want = {}
    for p in O.rows(tables, "forum_posts"):
        kids = sorted(by_post.get(p["id"], []), key=_sort_key) if p["id"] is not None else []
        want[(p["file_name"], p["line_no"])] = (p["id"], kids)
    got = {(r["file_name"], r["line_no"]): (r["post_id"], [tuple(c) for c in r["comments"]])
           for r in forum.post_comment_nesting(spark, tables).collect()}
    assert got == want


def test_question_threads(spark, tables):
    by_post = collections.defaultdict(list)
    for c in O.rows(tables, "forum_comments"):
        if c["post_id"] is not None:
            by_post[c["post_id"]].append(_comment_tuple(c))
    posts = O.rows(tables, "forum_posts")
    answers = collections.defaultdict(list)
    for p in posts:
        if p["post_type_id"] is not None and p["post_type_id"] != 1 and p["parent_id"] is not None:
            kids = sorted(by_post.get(p["id"], []), key=_sort_key) if p["id"] is not None else []
            answers[p["parent_id"]].append((p["id"], kids))
    got = {(r["file_name"], r["line_no"]): (r["question_id"], [tuple(c) for c in r["comments"]],
                                             [(a["answer_id"], [tuple(c) for c in a["comments"]]) for a in r["answers"]])
           for r in forum.question_threads(spark, tables).collect()}
    want = {}
    for p in posts:
        if p["post_type_id"] == 1:
            kids = sorted(by_post.get(p["id"], []), key=_sort_key) if p["id"] is not None else []
            ans = answers.get(p["id"], []) if p["id"] is not None else []
            want[(p["file_name"], p["line_no"])] = (p["id"], kids, sorted(
                ans, key=lambda a: ((a[0] is not None, a[0]), [_sort_key(c) for c in a[1]])))
    assert got == want


def test_comment_summaries(spark, tables):
    comments = O.rows(tables, "forum_comments")
    tokens = collections.Counter(t for c in comments if c["text"] is not None for t in O.comma_tokens(c["text"]))
    assert {r["token"]: r["occurrences"] for r in forum.comment_token_count(spark, tables).collect()} == dict(tokens)
    mm = {}
    for c in comments:
        if c["user_id"] is None or c["creation_date"] is None:
            continue
        lo, hi, n = mm.get(c["user_id"], (c["creation_date"], c["creation_date"], 0))
        mm[c["user_id"]] = (min(lo, c["creation_date"]), max(hi, c["creation_date"]), n + 1)
    got = {r["user_id"]: (r["first_comment"], r["last_comment"], r["comments"])
           for r in forum.comment_min_max_count(spark, tables).collect()}
    assert got == mm
    assert {r["user_id"] for r in forum.distinct_commenters(spark, tables).collect()} == \
        {c["user_id"] for c in comments if c["user_id"] is not None}
    per_user = collections.Counter(c["user_id"] for c in comments if c["user_id"] is not None)
    top = sorted(per_user.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r["rank"], r["user_id"], r["comments"]) for r in forum.top_commenters(spark, tables).orderBy("rank").collect()] \
        == [(i + 1, u, n) for i, (u, n) in enumerate(top)]


def test_length_statistics(spark, tables):
    lengths = O.comment_lengths(tables)
    by_hour = {r["hour"]: r for r in forum.comment_length_by_hour(spark, tables).collect()}
    assert set(by_hour) == set(lengths)
    for h, vals in lengths.items():
        assert by_hour[h]["comments"] == len(vals)
        assert O.isclose(by_hour[h]["avg_length"], sum(vals) / len(vals))
    for fn in (forum.comment_length_median_stddev, forum.comment_length_histogram_stats):
        got = {r["hour"]: r for r in fn(spark, tables).collect()}
        assert set(got) == set(lengths)
        for h, vals in lengths.items():
            assert got[h]["comments"] == len(vals)
            assert O.isclose(got[h]["median_length"], O.median(vals))
            want_sd = O.stdev(vals)
            assert (got[h]["stddev_length"] is None) == (want_sd is None)
            if want_sd is not None:
                assert math.isclose(got[h]["stddev_length"], want_sd, rel_tol=1e-9)
    for r in forum.comment_length_quantiles_approx(spark, tables).collect():
        vals = sorted(lengths[r["hour"]])
        n = len(vals)
        assert r["comments"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_reputation_summaries(spark, tables):
    users = O.rows(tables, "forum_users")
    reps = [u["reputation"] for u in users if u["reputation"] is not None]
    assert O.isclose(forum.average_reputation(spark, tables).first()[0], sum(reps) / len(reps))
    ordered = sorted((u for u in users if u["reputation"] is not None),
                     key=lambda u: (-u["reputation"], u["id"] if u["id"] is not None else -1, u["file_name"], u["line_no"]))
    got = [tuple(r) for r in forum.top_reputation(spark, tables).orderBy("rank").collect()]
    assert got == [(i + 1, u["id"], u["reputation"], u["display_name"]) for i, u in enumerate(ordered[:10])]
    seen, distinct = set(), []
    for u in ordered:
        if u["reputation"] not in seen:
            seen.add(u["reputation"])
            distinct.append(u)
    got = [tuple(r) for r in forum.top_reputation(spark, tables, distinct_scores=True).orderBy("rank").collect()]
    assert got == [(i + 1, u["id"], u["reputation"], u["display_name"]) for i, u in enumerate(distinct[:10])]


def test_anonymize_keeps_rows(spark, tables):
    want = sorted(((c["post_id"], c["score"], c["text"], c["creation_date"].date())
                   for c in O.rows(tables, "forum_comments") if c["creation_date"] is not None), key=repr)
    got = sorted((tuple(r) for r in forum.comment_anonymize(spark, tables).collect()), key=repr)
    assert got == want
    ids = {r[0] for r in forum.comment_anonymize_and_distinct(spark, tables).collect()}
    assert ids == {c["user_id"] for c in O.rows(tables, "forum_comments") if c["user_id"] is not None}


@pytest.mark.parametrize("table", ["forum_users", "forum_posts", "forum_comments"])
def test_attribute_map_matches_xml_parser(spark, tables, table):
    from pyspark.sql import functions as F

    from loglathe.functions.xml import xml_attribute_map
    df = spark.read.parquet(f"{tables}/{table}.parquet")
    got = {(r[0], r[1]): r[2] for r in df.select("file_name", "line_no", xml_attribute_map(F.col("line"))).collect()}
    for r in O.lines(tables, table):
        want = O.parse_row(r["line"])
        g = got[(r["file_name"], r["line_no"])]
        assert (g is None) == (want is None), r["line"][:200]
        if want is not None:
            assert dict(g) == dict(want), r["line"][:200]
