"""Bloom filters built and probed on Spark.

A filter of ``m`` bits and ``k`` hashes is stored as a table of 64-bit words
``(word, bits)`` (all words present, zero where no bit is set) plus a one-row
table ``(members, num_bits, num_hashes)``. Bit positions are
``pmod(xxhash64(i, member), m)`` for ``i`` in ``0..k-1``.

Probing broadcasts the words as one dense array when the filter is at most
``max_broadcast_bytes``; a larger filter is probed with a join of the probe
positions against the word table, so no size limit applies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_BYTES = 64 << 20


def bloom_size(n: int, p: float) -> tuple[int, int]:
    """``m = floor(-n ln p / (ln 2)^2)`` bits and ``k = round(m / n * ln 2)`` hashes."""
    m = int(math.floor(-n * math.log(p) / (math.log(2) ** 2)))
    k = int(round(m / n * math.log(2)))
    return max(m, 1), max(k, 1)


@dataclass
class BloomFilter:
    path: str
    members: int
    num_bits: int
    num_hashes: int

    def words(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/words")


def _positions(member: Column, m: int, k: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(i), member), F.lit(m)) for i in range(k)]


def build_bloom(members: DataFrame, col: str, n: int, p: float, path: str) -> BloomFilter:
    """Build and store the filter of the distinct non-null values of ``col``.

    One job: distinct members (counted by an observation on the way), their
    ``k`` bit positions, and one ``bit_or`` per 64-bit word. Words with no bit
    set join the same aggregation as zeros, so the stored table is dense.
    """
    spark = members.sparkSession
    m, k = bloom_size(n, p)
    obs = Observation("bloom_members")
    distinct = members.select(F.col(col).cast("string").alias("member")).where(F.col("member").isNotNull()) \
        .distinct().observe(obs, F.count(F.lit(1)).alias("members"))
    pos = distinct.select(F.explode(F.array(*_positions(F.col("member"), m, k))).alias("pos"))
    set_bits = pos.select((F.col("pos") / 64).cast("bigint").alias("word"),
                          F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("pos") % 64).cast("int"))
                          .alias("bit"))
    zeros = spark.range((m + 63) // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bit"))
    dense = set_bits.unionByName(zeros).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    dense.write.mode("overwrite").parquet(f"{path}/words")
    count = int(obs.get["members"])
    spark.createDataFrame([(count, m, k)], "members bigint, num_bits bigint, num_hashes int") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")
    return BloomFilter(path, count, m, k)


def load_bloom(spark: SparkSession, path: str) -> BloomFilter:
    meta = spark.read.parquet(f"{path}/meta").first()
    return BloomFilter(path, int(meta["members"]), int(meta["num_bits"]), int(meta["num_hashes"]))


def _dense_array(spark: SparkSession, bloom: BloomFilter) -> Column:
    words = bloom.words(spark)
    return words.select(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))),
                                    lambda s: s["bits"]).alias("a")).scalar()


def might_contain(spark: SparkSession, bloom: BloomFilter, member: Column) -> Column:
    """True when ``member`` may be in the filter (broadcast probe; never a false negative)."""
    arr = _dense_array(spark, bloom)
    return _probe(arr, bloom, member)


def _probe(arr: Column, bloom: BloomFilter, member: Column) -> Column:
    cond = F.lit(True)
    for pos in _positions(member.cast("string"), bloom.num_bits, bloom.num_hashes):
        word = F.element_at(arr, (pos / 64).cast("int") + 1)
        cond = cond & (F.bit_get(word, (pos % 64).cast("int")) == F.lit(1))
    return member.isNotNull() & cond


def fits_broadcast(bloom: BloomFilter, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    return bloom.num_bits / 8 <= max_bytes


def filter_members(spark: SparkSession, df: DataFrame, key: str, bloom: BloomFilter,
                   max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be a member."""
    if fits_broadcast(bloom, max_broadcast_bytes):
        return df.where(might_contain(spark, bloom, F.col(key)))
    hits = _join_probe(spark, df.select(F.col(key).cast("string").alias("_m")).where(F.col("_m").isNotNull())
                       .distinct(), "_m", bloom)
    return df.join(hits, F.col(key).cast("string") == F.col("_m"), "left_semi")


def _join_probe(spark: SparkSession, candidates: DataFrame, col: str, bloom: BloomFilter) -> DataFrame:
    """Distinct candidate values that pass every probe, using a join against the word table."""
    k = bloom.num_hashes
    pos = candidates.select(col, F.explode(F.array(*_positions(F.col(col), bloom.num_bits, k))).alias("pos"))
    probed = pos.join(bloom.words(spark), (F.col("pos") / 64).cast("bigint") == F.col("word"))
    ok = F.bit_get(F.col("bits"), (F.col("pos") % 64).cast("int")) == F.lit(1)
    return probed.groupBy(col).agg(F.min(ok).alias("all_set")).where("all_set").select(col)


def rows_with_member_token(spark: SparkSession, df: DataFrame, tokens: Column, bloom: BloomFilter,
                           max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Rows with at least one token that may be a member; each row at most once."""
    if fits_broadcast(bloom, max_broadcast_bytes):
        staged = df.withColumn("_bloom_bits", _dense_array(spark, bloom)).withColumn("_tokens", tokens)
        kept = staged.where(F.exists("_tokens", lambda t: _probe(F.col("_bloom_bits"), bloom, t)))
        return kept.drop("_bloom_bits", "_tokens")
    keyed = df.withColumn("_tokens", tokens).withColumn("_row", F.monotonically_increasing_id())
    distinct_tokens = keyed.select(F.explode(F.array_distinct("_tokens")).alias("_t")).distinct()
    hits = _join_probe(spark, distinct_tokens, "_t", bloom)
    exploded = keyed.select("*", F.explode(F.array_distinct("_tokens")).alias("_t"))
    matched = exploded.join(hits, "_t", "left_semi").dropDuplicates(["_row"])
    return matched.drop("_t", "_tokens", "_row")
