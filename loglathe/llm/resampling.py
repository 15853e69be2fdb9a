"""Draw documents that resemble a target collection, by importance weights over hashed word runs.

Runs of words hash into a fixed number of buckets. A bucket that the target uses more than the corpus does has a
positive gain; the mean gain of a document's runs is its weight. Adding seeded Gumbel noise to the
weights and taking the highest sums draws documents without replacement, in proportion to their weights.

Texts are counted a batch at a time: they are joined with separators, one pattern finds the words of the whole batch,
and runs that reach over the end of a document are masked before the buckets are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglathe.llm.tables import others, stored, text_slices

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SPAN = np.dtype([("start", np.int64), ("stop", np.int64), ("crc", np.uint32)])
SLICE_BYTES = 4 << 20
BUCKETS = 10_000
WEIGHED = "n_words long, n_features long, weight long"


def hashed_runs(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the text it lies in, and the words of each text."""
    joined = b"\0".join(texts).lower()
    words = np.fromiter(((m.start(), m.end(), crc32(m[0])) for m in WORD.finditer(joined)), SPAN)
    ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    owner = np.searchsorted(ends, words["start"], "right")
    hashes, runs, owners = words["crc"], [words["crc"]], [owner]
    for size in range(2, longest + 1):
        last = words[size - 1:]
        hashes = np.fromiter((crc32(b" " + joined[start:stop], int(before)) for before, (start, stop, _)
                              in zip(hashes, last, strict=False)), np.uint32, len(last))
        inside = owner[:len(last)] == owner[size - 1:]
        runs.append(hashes[inside])
        owners.append(owner[:len(last)][inside])
    return np.concatenate(runs) % np.uint32(buckets), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """How many word runs of all texts fall into each bucket: (bucket, n); buckets without runs are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for rows in text_slices(batches, 0, SLICE_BYTES):
            texts = rows.column(0).fill_null("").cast(pa.binary()).to_pylist()
            total += np.bincount(hashed_runs(texts, longest, buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    return docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, 1,000 times the logarithm of its share of ``target`` over its share of ``docs``, rounded down.

    Every bucket counts one more run than it has. The result has ``buckets`` entries, whatever the size of the tables.
    """

    def counts(rows: DataFrame) -> np.ndarray:
        total = np.zeros(buckets)
        for bucket, n in bucket_counts(rows, longest, buckets).collect():
            total[bucket] = n
        return total

    own, wanted = counts(docs), counts(target)
    share = (wanted + 1) * (own.sum() + buckets) / ((own + 1) * (wanted.sum() + buckets))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def gumbel_noise(seed: int) -> Column:
    """1,000 times a standard Gumbel variate, rounded down; it depends only on ``seed`` and ``doc_id``."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    digits = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((digits + 0.5) / 4294967296)))


def with_importance(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``docs`` with a struct ``importance``: ``n_words``, ``n_features``, ``weight`` and ``score``.

    ``n_features`` counts the runs of 1 to ``longest`` words, ``weight`` is the mean of their gains rounded down, and
    ``score`` adds the noise. Null texts and texts without words have no features and weight 0. Other columns pass
    through, except one named ``importance``.
    """

    @F.pandas_udf(WEIGHED)
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            texts = [(text or "").encode() for text in column]
            cuts = np.flatnonzero(np.diff(np.cumsum([len(text) for text in texts]) // SLICE_BYTES)) + 1
            parts = []
            for begin, end in zip([0, *cuts], [*cuts, len(texts)], strict=True):
                runs, owners, words = hashed_runs(texts[begin:end], longest, len(gains))
                features = np.bincount(owners, minlength=end - begin)
                sums = np.zeros(end - begin, np.int64)
                np.add.at(sums, owners, gains[runs])
                parts.append(pd.DataFrame({"n_words": words, "n_features": features,
                                           "weight": sums // np.maximum(features, 1)}))
            yield pd.concat(parts, ignore_index=True)

    weighed = docs.select(F.struct("*").alias("doc"), F.col("doc_id"), weigh("text").alias("w"))
    made = F.struct("w.n_words", "w.n_features", "w.weight", (F.col("w.weight") + gumbel_noise(seed)).alias("score"))
    return weighed.select(*others(docs, "importance"), made.alias("importance"))


def with_draw_rank(docs: DataFrame, percent: int = 10, min_words: int = 20) -> DataFrame:
    """The result of ``with_importance`` with a column ``draw_rank``: 1, 2, 3, ... for the drawn documents, else null.

    Of the N documents with at least ``min_words`` words, the N * ``percent`` / 100 (rounded down) highest scores are
    drawn, ties to the smaller ``doc_id`` (null first); repeated rows are drawn one by one. An earlier column
    ``draw_rank`` is replaced. Stores ``docs`` once, so drop columns that are not needed.

    Scores are whole numbers within a range that the logarithms bound (below 100,000 values for any table), so their
    histogram can be broadcast. It gives the number of documents above each score, and only documents of equal score
    are then numbered together.
    """
    rows = stored(docs.drop("draw_rank").select(F.struct("*").alias("doc")), "importance")
    score, fits = F.col("doc.importance.score"), F.col("doc.importance.n_words") >= min_words
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = (rows.where(fits).groupBy(score.alias("score")).agg(F.count("*").alias("n"))
             .select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"),
                     F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("quota"))
             .where("above < quota"))
    marked = rows.select("doc", F.when(fits, score).alias("score")).join(F.broadcast(above), "score", "left")
    within = Window.partitionBy("score").orderBy("doc.doc_id", "doc.importance.n_features", "doc.importance.weight")
    drawn = (marked.where("above is not null").withColumn("draw_rank", F.col("above") + F.row_number().over(within))
             .withColumn("draw_rank", F.when(F.col("draw_rank") <= F.col("quota"), F.col("draw_rank"))))
    rest = marked.where("above is null").withColumn("draw_rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select(*others(docs, "draw_rank"), "draw_rank")
