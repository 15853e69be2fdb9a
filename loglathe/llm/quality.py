"""Text quality from compression with dictionaries of good and bad text.

A text that compresses better with a zstandard dictionary of good texts than with one of bad texts
resembles the good ones. The difference of the two sizes over the larger one, together with the smaller size over the
text's own, is calibrated to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.llm.tables import others

PIECE = 512
DICTIONARY = 64 << 10


@dataclass(frozen=True)
class QualityModel:
    """The dictionaries of bad and good text, and the intercept and weights of the two measures."""

    bad: bytes
    good: bytes
    weights: tuple[float, float, float]


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + PIECE] for i in range(0, len(data), PIECE)]


def dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of ``texts``; of too few to train on, their own end."""
    pieces = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY:]


@lru_cache(maxsize=4)
def _compressor(data: bytes) -> zstandard.ZstdCompressor:
    options = zstandard.ZstdCompressionParameters.from_level(
        1, write_dict_id=False, write_content_size=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    words = zstandard.ZstdCompressionDict(data)
    words.precompute_compress(compression_params=options)
    return zstandard.ZstdCompressor(compression_params=options, dict_data=words)


def measures(text: str | None, bad: bytes, good: bytes) -> tuple[float, float]:
    """Normalised difference of the compressed sizes, and the smaller one over the text's size.

    All pieces of the text are compressed on their own, so that a long text does not outgrow the dictionary.
    """
    pieces = _pieces(text)
    sizes = [sum(len(_compressor(data).compress(piece)) for piece in pieces) for data in (bad, good)]
    return (sizes[0] - sizes[1]) / max(*sizes, 1), min(sizes) / max(1, sum(map(len, pieces)))


def calibrated(values: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps; ``counts`` says how many rows a row stands for."""
    mean, spread = values.mean(axis=0), values.std(axis=0) + 1e-9
    rows = np.column_stack([np.ones(len(values)), (values - mean) / spread])
    counts = counts / counts.mean()
    weights = np.zeros(3)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (counts * (labels - chance)) - 0.1 * weights
        weights += np.linalg.solve((rows * (counts * chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(3), slope)
    scaled = weights[1:] / spread
    return float(weights[0] - scaled @ mean), float(scaled[0]), float(scaled[1])


def _sampled_text(most_bytes: int) -> Column:
    """``text``, or evenly spread pieces of one with over ``most_bytes``: as many as fill that many bytes in ASCII."""
    pieces = max(2, most_bytes // PIECE)
    room = F.greatest(F.char_length("text") - PIECE, F.lit(0))
    spread = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.substring(
        F.col("text"), F.floor(i * room / (pieces - 1)).cast("int") + 1, F.lit(PIECE)))
    return F.when(F.octet_length("text") <= most_bytes, F.col("text")).otherwise(F.array_join(spread, ""))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000, most_bytes: int = 16_384) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 0 or 1).

    At most ``per_class`` labelled documents of each class, chosen by a hash of their id, are read. Of a text over
    ``most_bytes``, evenly spread pieces stand for the whole. Half of them fill the dictionaries, the others calibrate. If a class has no
    text, all scores equal the share of good labels (0.5 without labels).
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    totals = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    chosen = None
    for quality in (0, 1):
        part = labels.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .where(F.octet_length("text") > 0).withColumn("text", _sampled_text(most_bytes)).orderBy("doc_id", "text").collect())
    fitting = {q: [r.text for r in rows if r.quality == q][::2] for q in (0, 1)}
    checking = [(r.text, q) for q in (0, 1) for r in [r for r in rows if r.quality == q][1::2]]
    if not fitting[0] or not fitting[1] or len({q for _, q in checking}) < 2:
        share = min(0.999, max(0.001, totals.get(1, 0) / sum(totals.values()))) if totals else 0.5
        return QualityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0))
    bad, good = dictionary(fitting[0]), dictionary(fitting[1])
    known = np.array([q for _, q in checking], float)
    stands_for = np.where(known == 1, totals[1] / known.sum(), totals[0] / (1 - known).sum())
    values = np.array([measures(text, bad, good) for text, _ in checking])
    return QualityModel(bad, good, calibrated(values, known, stands_for))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``: the probability from 0 to 1 that a text is good.

    Null and empty texts compress to nothing and get the score of measures 0. Other columns pass through,
    except one named ``quality_score``.
    """

    def score(texts: pd.Series) -> pd.Series:
        base, difference, size = model.weights
        values = np.array([measures(t, model.bad, model.good) for t in texts]).reshape(-1, 2)
        return pd.Series(1 / (1 + np.exp(-np.clip(base + values @ [difference, size], -30, 30))))

    return docs.select(F.struct("*").alias("doc")).select(
        *others(docs, "quality_score"), F.pandas_udf(score, "double")("doc.text").alias("quality_score"))
