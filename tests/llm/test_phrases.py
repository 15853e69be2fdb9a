import random

import pandas as pd

from loglathe.llm.phrases import fingerprinted, fingerprints, likeness, with_next_text
from tests.llm.corpus import ODD_TEXTS, documents, words


def test_fingerprints_ignore_the_offset_and_follow_the_shared_part():
    rng = random.Random(9)
    one, other = (" ".join(words(rng, 600, 10**6)) for _ in range(2))
    a, same, shifted, half, b = fingerprints([t.encode() for t in (one, one, "odd " + one, one[:len(one) // 2] + other, other)])
    assert a == same and likeness(a, same) == 1
    assert likeness(a, shifted) > 0.9 and likeness(a, b) < 0.1 and 0.1 < likeness(a, half) < 0.6


def test_a_text_has_the_same_fingerprint_alone_and_among_others(spark):
    texts = [t or "" for t in ODD_TEXTS] + ["aaaa", "ab" * 50, "a"]
    together = fingerprints([t.encode() for t in texts])
    assert together == [fingerprints([t.encode()])[0] for t in texts]
    assert [bool(f) for f in together] == [bool(t) for t in texts]
    rows = documents(spark, ODD_TEXTS).select("doc_id", fingerprinted("text").alias("f")).collect()
    assert [r.f for r in sorted(rows)] == together[:len(ODD_TEXTS)]


def following(docs):
    def work(rows):
        return pd.DataFrame(rows, columns=["doc_id", "text", "next"]).astype({"doc_id": "Int64"})

    return with_next_text(docs, work, "doc_id long, text string, next string").collect()


def test_next_text_wraps_around_over_all_partitions(spark):
    rng = random.Random(1)
    texts = {i: " ".join(words(rng, 5)) for i in rng.sample(range(10**6), 500)} | {10**7: None, -5: ""}
    order = sorted(texts)
    rows = following(documents(spark, texts).repartition(6))
    assert len(rows) == len(texts)
    after = dict(zip(order, order[1:] + order[:1], strict=True))
    assert {r.doc_id: r.next for r in rows} == {i: texts[after[i]] or "" for i in order}


def test_repeated_and_null_ids_one_row_and_no_row(spark):
    docs = documents(spark, ["a", "b"]).union(documents(spark, ["a", "c"])).union(
        documents(spark, ["z"]).selectExpr("cast(null as long)", "text", "lang", "source", "n_chars"))
    rows = following(docs)
    assert sorted((r.doc_id is None, r.text) for r in rows) == [(False, t) for t in "aabc"] + [(True, "z")]
    assert sorted(r.next for r in rows) == ["a", "a", "b", "c", "z"]
    assert [r.next for r in following(documents(spark, ["only"]))] == ["only"]
    assert following(documents(spark, [])) == []
