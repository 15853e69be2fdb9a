import random
import re

from loglathe.llm.substring_dedup import cut_repeated_passages
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, documents, words


def brute_force(texts: dict, size: int) -> dict:
    """Id -> (words, cut words, kept text), window by window."""
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(split):
        for at in range(len(split[i]) - size + 1):
            first.setdefault(tuple(split[i][at:at + size]), i)
    out = {}
    for i, own in split.items():
        cut = {at + k for at in range(len(own) - size + 1) if first[tuple(own[at:at + size])] < i for k in range(size)}
        out[i] = (len(own), len(cut), " ".join(w for k, w in enumerate(own) if k not in cut))
    return out


def result(docs, size):
    return {r.doc_id: (r.cut.n_words, r.cut.n_removed, r.cut.kept) for r in cut_repeated_passages(docs, size).collect()}


def test_equals_brute_force_on_shared_passages(spark):
    rng = random.Random(5)
    passages = [words(rng, n) for n in (12, 13, 14, 60)]
    texts = {}
    for i in range(120):
        parts = [words(rng, rng.randrange(0, 40)), rng.choice(passages), words(rng, rng.randrange(0, 30)),
                 rng.choice(passages)]
        texts[i * 7 + 3] = rng.choice([" ", "\n", "  "]).join(w for part in parts for w in part)
    texts |= {2000 + i: t for i, t in enumerate(ODD_TEXTS * 2)} | {3000: texts[3], 3001: texts[3]}
    docs = documents(spark, texts).repartition(5)
    assert result(docs, 13) == brute_force(texts, 13)
    assert result(docs, 3) == brute_force(texts, 3)


def test_repeated_rows_null_ids_and_clashing_names(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text, None, None, None)] * 2 + [(None, text, None, None, None), (2, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as cut", "2 as id_key", "3 as doc")
    got = cut_repeated_passages(docs)
    assert got.columns == [*docs.columns[:5], "id_key", "doc", "cut"]
    assert sorted((r.doc_id or 0, r.cut.n_words, r.cut.n_removed) for r in got.collect()) == [
        (0, 20, 20), (1, 20, 0), (1, 20, 0), (2, 0, 0)]


def test_empty_table(spark):
    assert cut_repeated_passages(documents(spark, [])).count() == 0
