"""Word search, waiting times and member scores, checked against plain Python over the same posts."""

from __future__ import annotations

import collections
import math
import re
import statistics

import numpy as np
import pytest

from loglathe.plans import answers

from tests.forum_oracle import isclose, rows


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def latest(tables):
    found = {}
    for post in sorted(rows(tables, "forum_posts"), key=lambda p: (p["file_name"], p["line_no"])):
        if post["id"] is not None:
            found[post["id"]] = post
    return found


def test_index_weighs_every_word(spark, tables, tmp_path):
    counts = {}
    for key, post in latest(tables).items():
        words = collections.Counter()
        for text in (post["title"], post["body"]):
            plain = re.sub(r"<[^>]*>|&#?[A-Za-z0-9]+;", " ", text or "")
            words.update(w.lower() for w in re.findall(r"[^\W_]+", plain))
        counts[key] = words
    holders = collections.Counter(w for words in counts.values() for w in words)
    want = {(w, key): (n, n * math.log(len(counts) / holders[w])) for key, words in counts.items() for w, n in words.items()}
    index = answers.post_search_index(spark, tables, str(tmp_path / "index"))
    got = {(r.word, r.post_id): (r.occurrences, r.weight) for r in index.collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and isclose(got[k][1], want[k][1]) for k in want)

    asked = [w for w, _ in holders.most_common(40)[-2:]]
    sums = collections.Counter()
    for (word, key), (_, weight) in want.items():
        if word in asked:
            sums[key] += weight
    best = answers.search_posts(spark, str(tmp_path / "index"), [w.upper() for w in asked]).collect()
    assert [round(r.weight, 9) for r in best] == [round(w, 9) for _, w in sums.most_common(10)]


def test_waits_per_tag_and_year(spark, tables):
    posts = latest(tables)
    told = collections.defaultdict(list)
    for post in posts.values():
        if post["post_type_id"] not in (None, 1) and post["creation_date"]:
            told[post["parent_id"]].append(post["creation_date"])
    groups = collections.defaultdict(list)
    for key, post in posts.items():
        asked = post["creation_date"]
        if post["post_type_id"] == 1 and asked:
            wait = min(((t - asked).total_seconds() for t in told[key] if t >= asked), default=None)
            for tag in {t.lower() for t in re.findall("<([^<>]+)>", post["tags"] or "")}:
                groups[tag, asked.year].append(wait)
    got = {(r.tag, r.year): r for r in answers.tag_answer_times(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for key, waits in groups.items():
        known = [w for w in waits if w is not None]
        assert (got[key].questions, got[key].answered) == (len(waits), len(known))
        assert isclose(got[key].median_wait, statistics.median(known) if known else None)


def test_scores_solve_their_equations(spark, tables):
    posts = latest(tables)
    times = collections.Counter()
    for post in posts.values():
        question = posts.get(post["parent_id"])
        if post["post_type_id"] not in (None, 1) and question and question["post_type_id"] == 1:
            pair = question["owner_user_id"], post["owner_user_id"]
            if None not in pair and pair[0] != pair[1]:
                times[pair] += 1
    members = sorted({m for pair in times for m in pair})
    place = {m: i for i, m in enumerate(members)}
    flow = np.zeros((len(members), len(members)))
    for (asker, answerer), n in times.items():
        flow[place[answerer], place[asker]] = n
    given = flow.sum(axis=0)
    received = flow.sum(axis=1)
    flow = np.where(given > 0, flow / np.maximum(given, 1), 1 / max(len(members), 1))
    exact = np.linalg.solve(np.eye(len(members)) - 0.85 * flow, np.full(len(members), 0.15 / max(len(members), 1)))
    got = {r.user_id: r for r in answers.answerer_rank(spark, tables).collect()}
    assert sorted(got) == members
    for member, i in place.items():
        assert got[member].endorsements == received[i]
        assert abs(got[member].score / exact[i] - 1) < 1e-3


def test_no_posts_give_no_members(spark):
    empty = spark.createDataFrame([], "asker bigint, answerer bigint, times bigint")
    assert answers.member_scores(empty).collect() == []
