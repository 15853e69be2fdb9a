import heapq
import random
from fractions import Fraction

from pyspark.sql import functions as F

from loglathe.llm.mixing import BLOCK, SHARD_BLOCKS, highest_quotients, mixed, source_targets, word_count
from tests.llm.corpus import ODD_TEXTS, documents

SIZED = "doc_id long, source string, size long"


def filled(sizes: list[int], weights: list[int], repeats: int) -> list[Fraction]:
    """Targets by sharing the excess of full sources again until none is left."""
    left, targets, free = Fraction(sum(sizes)), [Fraction(0)] * len(sizes), set(range(len(sizes)))
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / total >= repeats * sizes[i]}
        for i in full or free:
            targets[i] = Fraction(repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def seats_won(votes: list[int], seats: int) -> list[int]:
    """Seats given one after the other to the highest quotient."""
    won, queue = [0] * len(votes), [(-Fraction(v), i) for i, v in enumerate(votes)]
    heapq.heapify(queue)
    for _ in range(seats):
        _, i = heapq.heappop(queue)
        won[i] += 1
        heapq.heappush(queue, (-Fraction(votes[i], 2 * won[i] + 1), i))
    return won


def test_word_count_of_odd_texts(spark):
    got = documents(spark, ODD_TEXTS).select("doc_id", word_count(F.col("text"))).collect()
    assert {i: n for i, n in got} == {i: len((t or "").encode().split()) for i, t in enumerate(ODD_TEXTS)}


def test_targets_share_the_excess_of_full_sources(spark):
    rng = random.Random(2)
    for _ in range(4):
        sizes = [rng.choice([1, 50, 900, 40_000]) * rng.randrange(1, 9) for _ in range(12)]
        weights = [i % 3 + 1 for i in range(12)]
        rows = spark.createDataFrame(list(zip(range(12), sizes, weights)), "i int, source_size long, weight long")
        got = {r.i: r.target for r in source_targets(rows).collect()}
        assert all(abs(got[i] - float(t)) < 1e-6 * sum(sizes) for i, t in enumerate(filled(sizes, weights, 3)))


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(4)
    groups = [([rng.randrange(1, 10 ** rng.randrange(1, 7)) for _ in range(rng.randrange(1, 40))], rng.randrange(0, 3000))
              for _ in range(20)] + [([5] * 7, 24), ([0, 0], 3), ([0, 9], 4)]
    rows = [(g, i, v, s) for g, (votes, s) in enumerate(groups) for i, v in enumerate(votes)]
    got = highest_quotients(spark.createDataFrame(rows, "g int, party int, votes long, seats long"),
                            ["g"], "votes", "seats", "won").collect()
    won = {(r.g, r.party): r.won for r in got}
    for g, (votes, seats) in enumerate(groups):
        assert [won[g, i] for i in range(len(votes))] == (seats_won(votes, seats) if any(votes) else [0] * len(votes))


def test_every_source_comes_near_its_target(spark):
    rng = random.Random(6)
    names = ["a", "B", None, "ü", "z", "tiny"]
    rows = [(i, rng.choices(names, [60, 10, 5, 10, 14, 1])[0], rng.choice([0, 1, 30, 300, 9000])) for i in range(3000)]
    sized = spark.createDataFrame(rows, SIZED)
    weights = spark.createDataFrame([(n, i % 3 + 1) for i, n in enumerate(names)], "source string, weight long")
    got = mixed(sized.repartition(6), weights).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    taken, target, shards = {}, {}, {}
    for r in got:
        assert (r.source, r["size"]) == rows[r.doc_id][1:] and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        shards[r.source] = -(-r.source_size // (BLOCK * SHARD_BLOCKS))
    assert len(target) == len(names) and abs(sum(target.values()) - sum(r[2] for r in rows)) < 1
    assert max(shards.values()) > 1 and all(abs(taken[n] - target[n]) <= BLOCK * (shards[n] + 1) for n in names)
    assert sorted(map(repr, mixed(sized.repartition(3), weights).collect())) == sorted(map(repr, got))


def test_many_shards_repeated_rows_and_no_rows(spark):
    rows = [(i % 700, "hot" if i % 3 else "cold", 700) for i in range(2100)]
    weights = spark.createDataFrame([("hot", 1), ("cold", 9), ("absent", 5)], "source string, weight long")
    sized = spark.createDataFrame(rows, SIZED)
    got = mixed(sized, weights, block=1).groupBy("source").agg(F.sum("taken"), F.max("target"), F.count("*")).collect()
    assert len(got) == 2 and sum(r[3] for r in got) == 2100
    assert all(abs(r[1] - r[2]) <= 40 for r in got)
    assert mixed(sized.limit(0), weights).count() == 0
    assert {r.taken for r in mixed(sized.withColumn("size", F.lit(0).cast("long")), weights).collect()} == {0}
