"""Exact top-k search by inner product with a ball tree per shard.

Every shard of the candidates is split into balls. The inner product of a query with any vector of a ball is at most
that with its centre plus the query's length times the ball's radius. A search opens the balls in order of this bound
and ends when it falls below the k-th best score so far. Each query first searches one shard; the k-th score found there is
shared with all others, which then skip most of their balls where the vectors form clusters.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglathe.llm.tables import stored

LEAF = 256
SHARD_ROWS = 8192
BLOCK_QUERIES = 1024
EXACT = float(1 << 53)
FOUND = "query_id long, vec_id long, score long"


@dataclass
class Ball:
    """A node of the tree; only leaves have rows, in order of their ids."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray | None = None
    parts: tuple[Ball, Ball] | None = None


class BallTree:
    """Balls over integer vectors with ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.points = self.vectors.astype(np.float64)
        self.longest = float(np.abs(self.points).max(initial=0))
        self.root = self._ball(np.arange(len(ids)))

    def _ball(self, rows: np.ndarray) -> Ball:
        points = self.points[rows]
        centre = points.mean(axis=0)
        distance = np.sqrt(((points - centre) ** 2).sum(axis=1))
        radius = float(distance.max())
        if len(rows) <= LEAF or radius == 0:
            return Ball(centre, radius, rows)
        one = points[distance.argmax()]
        other = points[((points - one) ** 2).sum(axis=1).argmax()]
        side = points @ (other - one)
        near = np.zeros(len(rows), bool)
        near[np.argpartition(side, len(rows) // 2)[:len(rows) // 2]] = True
        return Ball(centre, radius, parts=(self._ball(rows[near]), self._ball(rows[~near])))

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products; floating point serves while no sum can leave its exact range."""
        if self.longest * float(np.abs(query).max(initial=0)) * max(1, len(query)) < EXACT:
            return (self.points[rows] @ query.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ query

    def search(self, query_id: int, query: np.ndarray, k: int, least: int | None) -> list[tuple[int, int]]:
        """The best ``k`` (score, vec_id) scoring at least ``least``; the query's own id takes no part."""
        length = float(np.linalg.norm(query.astype(np.float64)))

        def bound(ball: Ball) -> float:
            value = float(ball.centre @ query) + length * ball.radius
            return value + 1e-9 * (abs(value) + length * (np.linalg.norm(ball.centre) + ball.radius)) + 1e-6

        best_scores, best_ids = np.empty(0, np.int64), np.empty(0, np.int64)
        heap, count = [(-bound(self.root), 0, self.root)], 0
        while heap:
            limit, _, ball = heappop(heap)
            if least is not None and -limit < least:
                break
            if ball.parts:
                for part in ball.parts:
                    count += 1
                    heappush(heap, (-bound(part), count, part))
                continue
            scores, ids = self.scores(ball.rows, query), self.ids[ball.rows]
            keep = ids != query_id
            if least is not None:
                keep &= scores >= least
            best_scores = np.concatenate([best_scores, scores[keep]])
            best_ids = np.concatenate([best_ids, ids[keep]])
            order = np.lexsort((best_ids, -best_scores))[:k]
            best_scores, best_ids = best_scores[order], best_ids[order]
            if len(order) == k:
                least = int(best_scores[-1])
        return list(zip(best_scores.tolist(), best_ids.tolist(), strict=True))


def scaled_vectors(rows: DataFrame, factor: int = 256) -> DataFrame:
    """(vec_id, vector): the components of ``embedding`` times ``factor``, rounded down to integers.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    component = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(component, lambda x: F.floor(x * factor)).alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, ties to the smaller ``vec_id``.

    Both tables hold ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; a candidate with the query's own id takes no part. Shorter vectors count as padded with zeros. Repeated
    rows of an id count as one vector each; a repeated query is answered once, with one of its vectors. Empty
    tables give an empty result. Queries meet the shards in blocks, so a task holds one shard and one block.
    """
    shards = max(1, -(-candidates.count() // SHARD_ROWS))
    asked = queries.dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    asked = asked.select("*", F.pmod(F.xxhash64(F.lit(1), "query_id"), F.lit(blocks)).alias("block"),
                         F.pmod(F.xxhash64("query_id"), F.lit(shards)).alias("home"))
    placed = candidates.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).alias("shard"))

    def search(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(asked):
            width = max(vectors.vector.map(len).max(), asked["query"].map(len).max())
            tree = BallTree(vectors.vec_id.to_numpy(), _matrix(vectors.vector, width))
            for number, query, least in zip(asked.query_id, _matrix(asked["query"], width), asked.least, strict=True):
                best = tree.search(number, query, k, None if pd.isna(least) else int(least))
                found += [(number, vec_id, score) for score, vec_id in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    def searched(asked: DataFrame) -> DataFrame:
        every = placed.withColumn("block", F.explode(_numbers(blocks)))
        return every.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, FOUND)

    first = stored(searched(asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("string"))), "found")
    reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
    bounded = asked.join(reached, "query_id", "left").withColumn(
        "least", F.when(F.col("n") == k, F.col("kth").cast("string")))
    others = bounded.withColumn("shard", F.explode(_numbers(shards))).where("shard <> home")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.union(searched(others)).withColumn(
        "rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
