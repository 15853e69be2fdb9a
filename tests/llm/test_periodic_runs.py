import random

from loglathe.llm.periodic_runs import collapse_runs
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, documents


def brute_force(text: str | None) -> tuple[list, str]:
    """Every run by comparing all words at all distances, and the collapsed text."""
    words = (text or "").encode().split()
    runs, taken = [], set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at + period - start
                if length >= max(6, 4 * period) and (start, length) not in taken:
                    taken.add((start, length))
                    runs.append((start, length, period))
                start = at + 1
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return sorted(runs), b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def periodic_text(rng: random.Random) -> str:
    """Made-up words with repeated stretches, some inside others."""
    out = []
    for _ in range(rng.randrange(1, 5)):
        block = [f"w{rng.randrange(rng.choice([2, 3, 50]))}" for _ in range(rng.choice([1, 2, 3, 5, 8, 17, 40]))]
        if rng.random() < 0.4:
            block += block[:2] * rng.randrange(2, 9)
        count = rng.randrange(1, 9)
        out += block * count + block[:rng.randrange(len(block))]
        out += [f"w{rng.randrange(400)}" for _ in range(rng.randrange(0, 30))]
    return " ".join(out)


def result(docs):
    return {r.doc_id: ([tuple(x) for x in r.periodic.runs], r.periodic.collapsed) for r in collapse_runs(docs).collect()}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    texts = [periodic_text(rng) for _ in range(400)] + ODD_TEXTS + ["a " * n for n in range(12)]
    texts += [" ".join(rng.choice("ab") for _ in range(60)) for _ in range(200)]
    texts += [" ".join(f"u{i % period}" for i in range(1500)) for period in (1, 7, 299, 300, 374, 375, 376)]
    assert result(documents(spark, texts).repartition(7)) == {i: brute_force(text) for i, text in enumerate(texts)}


def test_null_ids_repeated_rows_and_clashing_names(spark):
    rows = [(1, "a b " * 4, None, None, None)] * 2 + [(None, t, None, None, None) for t in ("c " * 6, "d " * 7, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as periodic", "2 as runs", "3 as doc", "4 as start")
    got = collapse_runs(docs)
    assert got.columns == [*docs.columns[:5], "runs", "doc", "start", "periodic"]
    assert sorted((r.doc_id or 0, r.runs, [tuple(x) for x in r.periodic.runs], r.periodic.collapsed)
                  for r in got.collect()) == [
        (0, 2, [], ""), (0, 2, [(0, 6, 1)], "c"), (0, 2, [(0, 7, 1)], "d"), *[(1, 2, [(0, 8, 2)], "a b")] * 2]


def test_empty_table(spark):
    assert collapse_runs(documents(spark, [])).count() == 0
