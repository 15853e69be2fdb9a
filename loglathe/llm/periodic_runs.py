"""Find and collapse periodic runs: stretches of words that repeat themselves several times in a row.

A run is a longest stretch in which words a fixed number of places apart, its period, are equal. Periods are searched by
octaves: P to 2 P - 1 for P = 1, 2, 4, ... For each octave a document is covered by overlapping tiles around boundaries
2 P words apart. Every run that repeats its period four times crosses such a boundary with P words to spare, so
two Z-functions from the boundary, one to each side, give the part of the run inside the tile. The parts are
shuffled by document and period and joined into whole runs.

A tile is solved only if the P words after its boundary occur again at a distance within the octave, which a rolling
hash tells for all tiles at once. Ordinary text hardly ever passes, so it costs a few array operations per octave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglathe.llm.tables import others, stored, text_slices
from loglathe.llm.words import hashed_words, mixed

SLICE_BYTES = 4 << 20
REPEATS = 4
PARTS = ["id_key", "text_key", "period", "start", "stop"]
RUNS = "array<struct<start:long,length:long,period:long>>"


def z_function(values: list[int]) -> list[int]:
    """For every place of ``values``, how many values from there on equal those at the start."""
    size = len(values)
    same = [size] + [0] * (size - 1)
    left = right = 0
    for i in range(1, size):
        reach = min(right - i, same[i - left]) if i < right else 0
        if i + reach >= right:
            while i + reach < size and values[reach] == values[i + reach]:
                reach += 1
            left, right = i, i + reach
        same[i] = reach
    return same


def solve_tile(words: list[int], boundary: int, octave: int) -> list[tuple[int, int, int]]:
    """The parts of runs around ``boundary`` with a period from ``octave`` to below twice that: (period, start, stop).

    A part reaches at least ``octave`` + period words past the boundary. Multiples of a shorter period are left out.
    """
    after = z_function(words[boundary:])
    periods = [p for p in range(octave, min(2 * octave, len(after))) if after[p] >= octave]
    if not periods:
        return []
    before = matches_before(words, boundary, 2 * octave)

    def repeats_sooner(period: int) -> bool:
        return any(before[d] >= before[period] and d + after[d] >= period + after[period]
                   for d in largest_divisors(period))

    return [(p, boundary - before[p], boundary + p + after[p]) for p in periods if not repeats_sooner(p)]


def matches_before(words: list[int], boundary: int, periods: int) -> list[int]:
    """For each period below ``periods``, how many words right before ``boundary`` equal those one period later."""
    back, ahead = words[:boundary][::-1], words[:boundary + periods][::-1]
    same = z_function([*back, -1, *ahead])
    last = len(same) - boundary
    return [0, *(same[last - period] if boundary + period <= len(words) else 0 for period in range(1, periods))]


def largest_divisors(number: int) -> list[int]:
    """``number`` divided by each of its prime factors."""
    out, rest, factor = [], number, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            out.append(number // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return [*out, number // rest] if rest > 1 else out


def returning(hashes: np.ndarray, boundary: np.ndarray, last: np.ndarray, octave: int) -> np.ndarray:
    """Which boundaries have a hash that occurs again ``octave`` to 2 ``octave`` - 1 places on, up to ``last``."""
    found = np.zeros(len(boundary), bool)
    if len(boundary) < octave:
        for i, (place, end) in enumerate(zip(boundary.tolist(), last.tolist(), strict=True)):
            found[i] = (hashes[place + octave:min(place + 2 * octave, end + 1)] == hashes[place]).any()
    else:
        for period in range(octave, 2 * octave):
            inside = np.flatnonzero(boundary + period <= last)
            found[inside] |= hashes[boundary[inside]] == hashes[boundary[inside] + period]
    return found


def run_parts(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Parts of all runs in texts whose word hashes lie end to end, as (text, period, start, stop).

    ``first`` numbers the first word of each text, with one more entry for the end.
    """
    sizes = np.diff(first)
    hashes, octave = words, 1
    while octave * REPEATS <= sizes.max(initial=0):
        texts = np.flatnonzero(sizes >= octave * REPEATS)
        tiles = sizes[texts] // (2 * octave)
        owner = np.repeat(texts, tiles)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(tiles) - tiles, tiles)
        boundary = first[owner] + number * 2 * octave
        hit = returning(hashes, boundary, first[owner + 1] - octave, octave)
        for text, middle in zip(owner[hit].tolist(), boundary[hit].tolist(), strict=True):
            begin = int(first[text])
            low, high = max(begin, middle - 2 * octave), min(int(first[text + 1]), middle + 5 * octave)
            for period, start, stop in solve_tile(words[low:high].tolist(), middle - low, octave):
                yield text, period, start + low - begin, stop + low - begin
        hashes = mixed(hashes[:-octave] * np.uint64(3) + hashes[octave:])
        octave *= 2


def find_runs(docs: DataFrame, least: int = 6) -> DataFrame:
    """All runs of at least ``least`` words and four periods: (id_key, text_key, start, length, period).

    ``id_key`` is ``doc_id`` (null: the largest long) and ``text_key`` the ``xxhash64`` of the text. Words are numbered
    from 0.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 2, SLICE_BYTES):
            words = hashed_words(rows.column(2))
            parts = np.array(list(run_parts(words.hashes, words.first)), np.int64).reshape(-1, 4)
            keys = [rows.column(i).take(pa.array(parts[:, 0])) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, parts[:, 1:].T)], PARTS)

    parts = docs.select(*row_keys(), "text").mapInArrow(solve, ", ".join(f"{name} long" for name in PARTS)).distinct()
    run = ["id_key", "text_key", "period"]
    before = Window.partitionBy(*run).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    breaks = F.coalesce(F.col("start") > F.max("stop").over(before) - F.col("period"), F.lit(True))
    number = F.sum(F.col("new").cast("long")).over(Window.partitionBy(*run).orderBy("start", "stop").rowsBetween(
        Window.unboundedPreceding, 0))
    joined = parts.withColumn("new", breaks).withColumn("number", number).groupBy(*run, "number").agg(
        F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("length"))
    return (joined.where(F.col("length") >= F.greatest(F.lit(least), REPEATS * F.col("period")))
            .select("id_key", "text_key", "start", "length", "period"))


def row_keys() -> list[Column]:
    """What tells documents apart: the id and the text."""
    return [F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id_key"), F.xxhash64("text").alias("text_key")]


def collapse(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    """The words outside all spans, joined by one space; spans are sorted by start and may overlap."""
    out = []
    for text, begins, ends in zip(texts, starts, stops, strict=True):
        words = (text or "").encode().split()
        kept, last = [], 0
        for begin, end in zip(begins if begins is not None else [], ends if ends is not None else [], strict=True):
            kept += words[last:begin]
            last = max(last, end)
        out.append(b" ".join(kept + words[last:]).decode())
    return pd.Series(out, dtype=object)


def collapse_runs(docs: DataFrame, least: int = 6) -> DataFrame:
    """``docs`` with a struct ``periodic``: all ``runs`` and the text ``collapsed`` to one period of each.

    ``runs`` has (start, length, period) of every run of at least ``least`` words and four periods, in this order; it is
    empty where there is none. A word goes if any run holds it after that run's first period; the others are
    joined by one space. Words lie between ASCII white space; a null text has none. Documents with null ids and
    repeated rows are treated like all others. Other columns pass through, except one named ``periodic``. An empty
    table gives an empty result.
    """
    runs = find_runs(docs, least).groupBy("id_key", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    keyed = docs.select(F.struct("*").alias("doc"), *row_keys())
    joined = keyed.join(stored(runs, "runs").hint("merge"), ["id_key", "text_key"], "left")
    spans = F.array_sort(F.transform("runs", lambda r: F.struct(
        (r["start"] + r["period"]).alias("start"), (r["start"] + r["length"]).alias("stop"))))
    text = F.pandas_udf(collapse, "string")("doc.text", spans["start"], spans["stop"])
    made = F.struct(F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), text.alias("collapsed"))
    return joined.select(*others(docs, "periodic"), made.alias("periodic"))
