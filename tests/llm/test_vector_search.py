import numpy as np

from loglathe.llm import vector_search
from loglathe.llm.vector_search import BallTree, scaled_vectors, top_inner_products


def brute_force(ids, vectors, queries, k):
    out = {}
    for q in queries:
        scores = vectors @ vectors[ids.tolist().index(q)]
        best = sorted((-int(s), int(i)) for s, i in zip(scores, ids, strict=True) if i != q)[:k]
        out |= {(q, rank + 1): (i, -s) for rank, (s, i) in enumerate(best)}
    return out


def data(rng, count=900):
    """Clusters, many equal vectors and ties."""
    ids = rng.permutation(count * 3)[:count]
    vectors = rng.integers(-4, 5, (count, 6)) + 20 * rng.integers(-1, 2, (count, 1))
    vectors[: count // 3] = vectors[0]
    return ids, vectors


def test_equals_brute_force_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 200)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    ids, vectors = data(np.random.default_rng(1))
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)],
                                  "vec_id long, vector array<long>")
    got = top_inner_products(table.where("vec_id % 10 = 0"), table, 5).collect()
    expected = brute_force(ids, vectors, [int(i) for i in ids if i % 10 == 0], 5)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == expected and len(got) == len(expected)


def test_tree_prunes_clusters_and_keeps_large_numbers_exact(monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF", 8)
    rng = np.random.default_rng(2)
    ids, vectors = data(rng)
    tree, opened = BallTree(ids, vectors), []
    scores = tree.scores
    tree.scores = lambda rows, query: opened.append(len(rows)) or scores(rows, query)
    tree.search(-1, vectors[-1], 5, None)
    assert sum(opened) < len(ids)
    huge = rng.integers(1 << 28, 1 << 29, (50, 4))
    best = BallTree(np.arange(50), huge).search(-1, huge[0], 1, None)[0]
    assert best == max((int(a @ huge[0]), i) for i, a in enumerate(huge))


def test_unusable_vectors_take_no_part_and_few_candidates_give_few_ranks(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.001]), (0, [0.5, -0.001]), (1, None), (2, [nan, 1.0]), (3, [None, 1.0]), (4, [inf, 1.0]), (5, [1.0]),
            (None, [1.0, 1.0])]
    table = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as label"))
    assert sorted((r.vec_id, r.vector) for r in table.collect()) == [(0, [128, -1]), (0, [128, -1]), (5, [256])]
    got = top_inner_products(table, table, 5).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 5, 128 * 256), (5, 1, 0, 128 * 256), (5, 2, 0, 128 * 256)]
    assert top_inner_products(table.where("false"), table.where("false")).count() == 0
