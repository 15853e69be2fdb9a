import random

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, documents, words


def test_all_stages_take_effect(spark, tmp_path):
    rng = random.Random(2)
    clean = {i: " ".join(words(rng, 200, 10**6)) for i in range(20)}
    line = "a made-up footer line that many of the documents carry"
    passage = " ".join(words(rng, 60, 10**6))
    texts = {i: f"{t}\n{line}" for i, t in clean.items()}
    texts |= {30: clean[3], 31: clean[3] + " extra", 32: f"{clean[4][:300]} {passage}", 33: f"{clean[5][-300:]} {passage}", 40: "12 34"}
    docs = documents(spark, texts | {50 + i: t for i, t in enumerate(ODD_TEXTS)})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert 40 not in kept["language"] and set(clean) <= set(kept["language"])
    assert sum(line in t for t in kept["lines"].values()) == 1
    assert not {30, 31} & set(kept["near duplicates"]) and set(clean) <= set(kept["near duplicates"])
    assert sum(passage in t for t in kept["passages"].values()) == 1
    assert kept["passages"][7].strip() == clean[7]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept["passages"])


def test_documents_without_any_language_label_stay(spark, tmp_path):
    docs = documents(spark, ["some words", "12 34", None, "", "\u0436"]).selectExpr(
        "doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 4}


def test_columns_named_like_those_of_the_operators_pass_through(spark, tmp_path):
    texts = [f"{'a line that several made-up documents share, word for word'}\nown {i} {'xyz' * i}" for i in range(6)]
    names = ["language", "lines", "cut", "marked_id", "row", "label"]
    docs = documents(spark, texts * 2).selectExpr("*", *[f"doc_id + {i} as {name}" for i, name in enumerate(names)]).checkpoint()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path)).collect()
        assert result and all([r[name] for name in names] == [r.doc_id + i for i in range(len(names))] for r in result)
