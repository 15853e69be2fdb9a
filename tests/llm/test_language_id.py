import os

import pytest
from pyspark.sql import functions as F

from loglathe.llm.language_id import identify_language, language_profiles
from loglathe.llm.tables import read_table
from tests.conftest import data_root
from tests.llm.corpus import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def learned(spark):
    docs = read_table(spark, os.path.join(data_root(), "sf0.01"), "documents")
    return docs, language_profiles(docs.where("doc_id % 3 <> 0"), per_language=80)


def test_held_out_accuracy(learned):
    docs, profiles = learned
    rows = identify_language(docs.where("doc_id % 3 = 0"), profiles).collect()
    assert set(profiles) == {"de", "en", "es", "fr"}
    assert sum(r.language.name == r.lang for r in rows) > 0.98 * len(rows)


def test_odd_texts_and_clashing_names(spark, learned):
    docs = documents(spark, [*ODD_TEXTS, "12 !?"]).selectExpr("*", "1 as language")
    rows = identify_language(docs, learned[1]).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for r in rows:
        assert (r.language.name == "und") == (not any(c.isalpha() for c in r.text or ""))
        assert 0 <= r.language.score <= 1


def test_without_labels_or_rows(spark):
    docs = documents(spark, ["some text", None])
    profiles = language_profiles(docs.withColumn("lang", F.lit(None).cast("string")))
    assert profiles == {}
    assert {r.language.name for r in identify_language(docs, profiles).collect()} == {"und"}
    assert identify_language(documents(spark, []), profiles).count() == 0
