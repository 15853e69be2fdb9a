import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from loglathe.llm.resampling import bucket_gains, with_draw_rank, with_importance
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, documents, words


def features(text: str | None, longest: int) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def brute_force(texts: list, target: list, longest: int, buckets: int, percent: int, min_words: int) -> dict:
    """Id -> (features, weight, score, rank), one document at a time."""
    def count(rows):
        return Counter(crc32(f.encode()) % buckets for text in rows for f in features(text, longest))

    own, wanted = count(texts), count(target)
    size, goal = own.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (size + buckets) / ((own[b] + 1) * (goal + buckets))))
            for b in range(buckets)]
    out = {}
    for i, text in enumerate(texts):
        gains = [gain[crc32(f.encode()) % buckets] for f in features(text, longest)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fits = sorted((i for i in out if len(features(texts[i], 1)) >= min_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(fits[:percent * len(fits) // 100]):
        out[i][3] = rank + 1
    return {i: tuple(row) for i, row in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_brute_force(spark, longest):
    rng = random.Random(8)
    texts = [rng.choice([" ", "-", "\n"]).join(words(rng, rng.randrange(60), 300)).title() for _ in range(700)] + ODD_TEXTS
    texts += ["İstanbul ÀÉ zero\0byte x", "!?"]
    target = [" ".join(words(rng, 50, 40)) for _ in range(30)] + [None]
    docs = documents(spark, texts).repartition(5)
    gains = bucket_gains(docs, documents(spark, target), longest, 100)
    got = with_draw_rank(with_importance(docs, gains, longest), percent=10, min_words=20)
    assert {r.doc_id: (r.importance.n_features, r.importance.weight, r.importance.score, r.draw_rank)
            for r in got.collect()} == brute_force(texts, target, longest, 100, 10, 20)


def test_ties_null_ids_and_clashing_names(spark):
    rows = [(i, "w " * 30, None, None, None) for i in (5, 5, None, None)] + [(7, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as importance", "2 as draw_rank", "3 as score", "4 as doc")
    got = with_draw_rank(with_importance(docs, bucket_gains(docs, docs.limit(0))), percent=75)
    assert got.columns == [*docs.columns[:5], "score", "doc", "importance", "draw_rank"]
    ranks = [(r.doc_id, r.draw_rank) for r in got.collect()]
    assert sorted(rank for _, rank in ranks if rank) == [1, 2, 3] and (7, None) in ranks


def test_empty_tables(spark):
    none = documents(spark, [])
    assert with_draw_rank(with_importance(none, bucket_gains(none, none))).count() == 0
