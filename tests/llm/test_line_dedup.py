import random

from loglathe.llm.line_dedup import drop_shared_lines
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, documents


def brute_force(texts, chars, holders):
    """Id -> (lines, dropped lines, kept text)."""
    folded = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = {i: [line.strip(" \t\n\x0b\x0c\r").translate(folded) for line in (t or "").split("\n")]
            for i, t in texts.items()}
    held = {}
    for i, own in keys.items():
        for key in own:
            held.setdefault(key, set()).add(i)
    out = {}
    for i, own in keys.items():
        drop = [len(k) >= chars and len(held[k]) >= holders and i != max(held[k]) for k in own]
        out[i] = (len(own), sum(drop),
                  "\n".join(line for line, gone in zip((texts[i] or "").split("\n"), drop, strict=True) if not gone))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(8)
    common = [f"Made-up line {n}: " + "é" * n for n in range(5, 60, 6)]
    texts = {}
    for i in range(150):
        lines = [rng.choice([rng.choice(common), rng.choice(common).upper().replace("É", "é") + " \t", f"own {i}", ""])
                 for _ in range(rng.randrange(0, 12))]
        texts[i] = "\n".join(lines)
    texts |= {500 + i: t for i, t in enumerate(ODD_TEXTS * 5)} | {900: "\n".join([common[-1]] * 3), 901: common[-1]}
    got = drop_shared_lines(documents(spark, texts).repartition(3)).collect()
    assert {r.doc_id: (r.lines.n_lines, r.lines.n_dropped, r.lines.kept) for r in got} == brute_force(texts, 40, 5)
    assert len(got) == len(texts)


def test_repeated_rows_null_ids_and_empty_table(spark):
    line = "an invented line that is long enough to count as shared"
    rows = [(i, line, None, None, None) for i in (1, 1, 2, 3, 4, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as lines", "2 as position", "3 as text_key")
    got = sorted((r.doc_id or 0, r.lines.n_dropped) for r in drop_shared_lines(docs).collect())
    assert got == [(0, 1), (1, 1), (1, 1), (2, 1), (3, 1), (4, 0)]
    assert drop_shared_lines(documents(spark, [])).count() == 0


def test_documents_without_dropped_lines_outside_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = drop_shared_lines(documents(spark, ["one\ntwo", None])).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [r.lines.n_dropped for r in got] == [0, 0]
