import os
import random

from loglathe.llm.quality import fit_quality, score_quality
from loglathe.llm.tables import read_table
from tests.conftest import data_root
from tests.llm.corpus import ODD_TEXTS, documents


def test_held_out_labels(spark):
    docs, labels = (read_table(spark, os.path.join(data_root(), "sf0.1"), name) for name in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 4 <> 0"))
    rows = score_quality(docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), model).collect()
    bad = [r.quality_score < 0.3 for r in rows if r.quality == 0]
    good = [r.quality_score >= 0.3 for r in rows if r.quality == 1]
    assert sum(bad) > 0.8 * len(bad) and sum(good) > 0.98 * len(good)


def test_odd_texts_and_few_or_no_labels(spark):
    docs = documents(spark, ODD_TEXTS).selectExpr("*", "1 as quality_score", "2 as quality")
    for pairs in ([], [(3, 1), (4, 1), (5, 1)], [(i, i % 2) for i in range(10)], [(3, 1), (3, 1), (None, 0), (4, None)]):
        model = fit_quality(docs, spark.createDataFrame(pairs, "doc_id long, quality int"))
        scores = [r.quality_score for r in score_quality(docs, model).collect()]
        assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    assert score_quality(documents(spark, []), model).count() == 0


def test_long_texts_are_learned_from(spark):
    rng = random.Random(4)
    texts = [" ".join(f"{'good' if i % 2 else 'bad'}{rng.randrange(300)}" for _ in range(5000)) for i in range(40)]
    docs = documents(spark, texts)
    model = fit_quality(docs, spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int"))
    scores = {r.doc_id: r.quality_score for r in score_quality(docs.where("doc_id >= 30"), model).collect()}
    assert all((score > 0.5) == (i % 2 == 1) for i, score in scores.items())
