"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by rules that see only a few neighbours: runs of one symbol join, deterministic
coin tossing turns neighbouring names into small labels, and a phrase starts at each local maximum of
the labels. Names of phrases are parsed again in the same way, which builds longer phrases. Equal substrings
thus get equal phrases, but for a few at their ends, wherever they stand. The least names make the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.llm.words import mixed

LEVELS = 2
GROUP_BYTES = 1 << 19
NAMES = 64
DIGITS = 12
BASE = 0xC2B2AE3D27D4EB4F


def _tossed(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a label differs from the one before it, plus the label's bit there."""
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[first] = ~labels[first]
    differing = labels ^ before
    lowest = differing & (~differing + labels.dtype.type(1))
    return (2 * np.bitwise_count(lowest - labels.dtype.type(1)) + ((labels & lowest) != 0)).astype(np.uint8)


def _grouped(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One name for the sequence of names from each start to the next."""
    place = np.arange(len(names)) - np.repeat(starts, np.diff(starts, append=len(names)))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, BASE, np.uint64))
    return mixed(np.add.reduceat(names * powers[place], starts))


def phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases one level up. ``first``: where each (non-empty) text starts."""
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[first] = True
    runs = np.flatnonzero(new)
    lengths = np.diff(runs, append=len(names)).astype(np.uint64)
    names = mixed(names[runs] + lengths * np.uint64(BASE))
    first = np.searchsorted(runs, first)
    labels = _tossed(_tossed(names, first), first)
    peaks = np.ones(len(labels), bool)
    peaks[1:] = labels[1:] > labels[:-1]
    lower = np.ones(len(labels), bool)
    lower[:-1] = labels[:-1] > labels[1:]
    lower[first[1:] - 1] = True
    peaks &= lower
    peaks[first] = True
    starts = np.flatnonzero(peaks)
    return _grouped(names, starts), np.searchsorted(starts, first)


def fingerprints(texts: list[bytes]) -> list[str]:
    """For each text, its least distinct phrase names in hexadecimal digits; an empty text has none."""
    out, group, held = [], [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held > GROUP_BYTES:  # groups that stay in the processor's cache
            out += _fingerprints(group)
            group, held = [], 0
    return out + _fingerprints(group)


def _fingerprints(texts: list[bytes]) -> list[str]:
    sizes = np.array([len(t) for t in texts], np.int64)
    filled = np.flatnonzero(sizes)
    out = [""] * len(texts)
    if not len(filled):
        return out
    names = mixed(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1))
    first = (np.cumsum(sizes) - sizes)[filled]
    for _ in range(LEVELS):
        names, first = phrases(names, first)
    names >>= np.uint64(64 - 4 * DIGITS)
    for at, part in zip(filled, np.split(names, first[1:]), strict=True):
        out[at] = "".join(f"{name:0{DIGITS}x}" for name in np.unique(part)[:NAMES].tolist())
    return out


def likeness(one: str, other: str) -> float:
    """Estimated share of the phrases of two texts that both have, from their fingerprints."""
    sets = [{text[i:i + DIGITS] for i in range(0, len(text), DIGITS)} for text in (one, other)]
    least = sorted(sets[0] | sets[1])[:NAMES]
    return sum(name in sets[0] and name in sets[1] for name in least) / len(least) if least else 1.0


def fingerprinted(text: Column) -> Column:
    """The fingerprint of a text column; null counts as empty."""

    def read(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints([(t or "").encode() for t in texts]), dtype=object)

    return F.pandas_udf(read, "string")(text)


def with_next_text(docs: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` to lists of (doc_id, text, next text) in order of ``doc_id``.

    The next text of the last document is that of the first. Nulls count as empty texts and null ids come last;
    rows under one id follow each other in an order that depends on their texts alone. Documents move once, to ranges of
    ids; the first document of a range also goes to the range before it.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    least, bounds = docs.select(F.min(key), F.percentile_approx(
        key, [i / parts for i in range(1, parts)] or [0.5], F.lit(100 * parts))).first()
    bounds = np.unique([b for b in bounds or [] if b > least][:parts - 1]).astype(np.int64)

    def ranges(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, ids, "right")
        heads = np.isin(ids, bounds)
        return pd.Series([[i, i - 1] if head else [i, len(bounds)] if key == least else [i]
                          for i, head, key in zip(own.tolist(), heads, ids, strict=True)])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                waiting.append(row)
                held += len(row[1])
                if held > 8 << 20 and len(waiting) > 1:
                    yield from finished(waiting)
                    waiting, held = waiting[-1:], len(row[1])
        yield from finished(waiting)

    def finished(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        own = [(a[0], a[1], b[1]) for a, b in zip(rows, rows[1:], strict=False) if not a[2]]
        if own:
            yield from pa.Table.from_pandas(work(own), preserve_index=False).to_batches()

    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key")).withColumn(
        "ranges", F.pandas_udf(ranges, "array<int>")("key"))
    spread = placed.select("doc_id", "text", "key", F.posexplode("ranges").alias("guest", "range"))
    wraps = (F.col("guest") == 1) & (F.col("key") == F.lit(least))
    return (spread.withColumn("wraps", wraps).repartitionById(parts, F.col("range"))
            .sortWithinPartitions("wraps", "key", F.xxhash64("text"), "guest")
            .select("doc_id", "text", (F.col("guest") == 1).alias("guest")).mapInArrow(pairs, schema))
