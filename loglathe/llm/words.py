"""Hashes of the words and word runs of whole texts, computed on Arrow string columns at once.

A word is a run of bytes other than ASCII white space (space, tab to carriage return). All
hashes are 64-bit and depend only on the words, so they agree between tasks and runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
RUN_BASE = 0xD6E8FEB86659FD93


@dataclass
class Words:
    """Every word of a column: its hash, and for each row the number of its first word."""

    hashes: np.ndarray
    first: np.ndarray  # one entry more than rows

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(BLOCK, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


@lru_cache(maxsize=1)
def _classes() -> tuple[np.ndarray, np.ndarray]:
    solid = np.ones(256, bool)
    solid[[9, 10, 11, 12, 13, 32]] = False
    folded = np.arange(256, dtype=np.uint8)
    folded[65:91] += 32
    return solid, folded


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def hashed_words(column: pa.Array, fold_case: bool = False) -> Words:
    """The words of a string column (null: no words); ``fold_case`` lower-cases A to Z first."""
    text = column.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    solid_bytes, folded = _classes()
    solid = solid_bytes[data]
    if fold_case:
        data = folded[data]
    starts, stops = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    filled = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    starts[heads], stops[tails] = solid[heads], solid[tails]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    return Words(_word_hashes(data, starts, stops), np.searchsorted(starts, bounds))


def _word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Polynomial hashes from running sums, a block of bytes at a time."""
    powers, inverse = _powers()
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = int(np.searchsorted(stops, origin + BLOCK, "right"))
        if last == first:  # a word longer than a block
            out[first] = xxhash.xxh3_64_intdigest(data[origin:stops[first]].tobytes())
            first += 1
            continue
        block = data[origin:stops[last - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[:len(block)], out=sums[1:])
        begin, end = starts[first:last] - origin, stops[first:last] - origin
        out[first:last] = (sums[end] - sums[begin]) * inverse[begin]
        first = last
    return mixed(out)


def run_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all runs of ``size`` words inside one row, and their first words."""
    runs = max(0, len(words.hashes) - size + 1)
    hashes = np.zeros(runs, np.uint64)
    for shift in range(size if runs else 0):
        hashes *= np.uint64(RUN_BASE)
        hashes += words.hashes[shift:shift + runs]
    room = np.repeat(words.first[1:] - size, np.diff(words.first))[:runs]
    at = np.flatnonzero(np.arange(runs) <= room)
    return mixed(hashes[at]), at
