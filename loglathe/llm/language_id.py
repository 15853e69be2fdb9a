"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. The vectors of a letter trigram, each rotated by its place,
multiply into the trigram's vector; a document is the weighted sum of its trigram vectors and a language the sum of its
documents. A document gets the language whose profile lies at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglathe.llm.tables import others, text_slices

DIMENSIONS = 512
LETTERS = 4096
BLOCK = 2048
SLICE_BYTES = 8 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_vectors() -> list[np.ndarray]:
    """Random signs of every letter, rotated for the first, second and third place of a trigram.

    Letters whose code points are 4,096 apart share a vector, which bounds the table.
    """
    signs = np.random.default_rng(17).integers(0, 2, (LETTERS, DIMENSIONS), np.int8) * 2 - 1
    return [np.roll(signs, turn, axis=1) for turn in (2, 1, 0)]


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def profile(text: str | None) -> np.ndarray | None:
    """The unit vector of a text's letter trigrams; None without any letter.

    Letters are lower-cased; other characters count as one word border. Counts enter by their square root.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _is_letter()[codes]
    if not letters.any():
        return None
    codes = np.where(letters, codes % (LETTERS - 1) + 1, 0).astype(np.int64)
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    grams, counts = np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True)
    first, second, third = _letter_vectors()
    total = np.zeros(DIMENSIONS, np.float32)
    for begin in range(0, len(grams), BLOCK):
        part = grams[begin:begin + BLOCK]
        vectors = first[part // LETTERS**2] * second[part // LETTERS % LETTERS] * third[part % LETTERS]
        total += np.sqrt(counts[begin:begin + BLOCK]).astype(np.float32) @ vectors.astype(np.float32)
    return total / max(np.linalg.norm(total), 1e-9)


def with_letters(docs: DataFrame) -> DataFrame:
    """``docs`` whose ``text`` holds a letter of any script."""

    def lettered(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, text or "")) for text in texts], dtype=bool)

    return docs.where(F.pandas_udf(lettered, "boolean")("text"))


def language_profiles(labelled: DataFrame, per_language: int = 5000) -> dict[str, np.ndarray]:
    """Profiles of all languages in the columns ``text`` and ``lang``; rows lacking either are ignored.

    Each language is learned from about ``per_language`` documents, chosen by a hash of their text, or from all
    if it has fewer.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = labelled.groupBy("lang").count().select("lang", (F.lit(float(per_language)) / F.col("count")).alias("share"))
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    chosen = labelled.join(F.broadcast(counts), "lang").where(share < F.col("share")).select("text", "lang")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for rows in text_slices(batches, 0, SLICE_BYTES):
            for text, lang in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
                if (vector := profile(text)) is not None:
                    totals[lang] = totals.get(lang, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.array(list(totals.values()), pa.list_(pa.float64()))],
            ["lang", "total"])

    places = F.posexplode("total").alias("place", "value")
    parts = chosen.mapInArrow(sums, "lang string, total array<double>").select("lang", places)
    summed = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("total"))
    found = {r.lang: np.array(r.total) for r in summed.orderBy("lang").collect()}
    return {lang: total / np.linalg.norm(total) for lang, total in found.items()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with a struct ``language``: the predicted ``name`` and a ``score`` from 0 to 1.

    The score is the cosine between the whole text and the language's profile, negative ones as 0. Texts
    that are null or hold no letter get ``und`` and score 0, as do all texts without profiles. Ties go to the
    name that sorts first. Other columns pass through, except one named ``language``.
    """
    names = sorted(profiles)
    table = np.array([profiles[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            vector = profile(text) if names else None
            if vector is None:
                out.append((UNKNOWN, 0.0))
            else:
                scores = table @ vector
                best = int(scores.argmax())
                out.append((names[best], min(1.0, max(0.0, float(scores[best])))))
        return pd.DataFrame(out, columns=["name", "score"])

    return docs.select(F.struct("*").alias("doc")).select(
        *others(docs, "language"), F.pandas_udf(predict, "name string, score double")("doc.text").alias("language"))
