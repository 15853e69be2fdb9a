"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash finds pre-tokens that are in the vocabulary as a whole. The others are merged
from their bytes: a heap holds the mergeable neighbours of a linked list by rank.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from loglathe.llm.tables import text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 600_000
SLICE_BYTES = 4 << 20


class PerfectHash:
    """A minimal perfect hash from byte strings to their values: as many slots as keys, none empty.

    Keys hash into small buckets. Each bucket stores the seed that sends its keys to free slots; large buckets choose
    first. A key that was not built in finds a slot whose key differs.
    """

    def __init__(self, values: dict[bytes, int]) -> None:
        keys = list(values)
        self.size, self.buckets = len(keys), max(1, len(keys) // 3)
        self.seeds, self.keys, self.values = np.zeros(self.buckets, np.int64), [b""] * self.size, [-1] * self.size
        groups: dict[int, list[tuple[int, bytes]]] = {}
        for key in keys:
            mark = xxhash.xxh3_64_intdigest(key)
            groups.setdefault(mark % self.buckets, []).append((mark, key))
        taken = np.zeros(self.size, bool)
        for bucket in sorted(groups, key=lambda b: -len(groups[b])):
            marks = np.array([mark for mark, _ in groups[bucket]], np.uint64)
            tries = np.arange(1, 17, dtype=np.uint64)
            while True:
                slots = np.sort(self._slots(marks[None, :], tries[:, None]), axis=1)
                fits = ~taken[slots].any(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if fits.any():
                    break
                tries = np.arange(tries[-1] + 1, tries[-1] + 1 + min(4 * len(tries), 1 << 14), dtype=np.uint64)
            self.seeds[bucket] = int(tries[fits.argmax()])
            for mark, key in groups[bucket]:
                slot = self._slot(mark, int(self.seeds[bucket]))
                taken[slot], self.keys[slot], self.values[slot] = True, key, values[key]
        self.seeds = self.seeds.tolist()

    def _slots(self, marks: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        mixed = (marks ^ (seeds * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def _slot(self, mark: int, seed: int) -> int:
        whole = (1 << 64) - 1
        return (((mark ^ (seed * 0x9E3779B97F4A7C15 & whole)) * 0xD6E8FEB86659FD93 & whole) >> 32) % self.size

    def get(self, key: bytes) -> int:
        """The value of ``key``, or -1."""
        mark = xxhash.xxh3_64_intdigest(key)
        slot = self._slot(mark, self.seeds[mark % self.buckets])
        return self.values[slot] if self.keys[slot] == key else -1


class ByteBpe:
    """Encoder and decoder of one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.whole, self.pattern = ranks, PerfectHash(ranks), regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known, self.words = _Remembered(self._looked_up), _Remembered(self._word)

    def _looked_up(self, token: str) -> bytes:
        """The ids of a pre-token from either tier, as bytes."""
        data = token.encode()
        rank = self.whole.get(data)
        return np.array([rank] if rank >= 0 else self.merged(data), np.int32).tobytes()

    def _word(self, word: str) -> bytes | None:
        """The ids of a word with the space before it, or of a newline; None if other white space touches it."""
        body = word[1:] if word[:1] == " " else word
        if word != "\n" and (not body or body[0].isspace() or body[-1].isspace()):
            return None
        return self._split(word)

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.pattern.findall(text)))

    def merged(self, data: bytes) -> list[int]:
        """Ids of a pre-token outside the vocabulary: the lowest rank merges first, the leftmost of equals."""
        rank_of, size = self.ranks.get, len(data)
        parts = [data[i:i + 1] for i in range(size)]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [-1 if (rank := rank_of(data[i:i + 2])) is None else rank * size + i for i in range(size)]
        waiting[-1] = -1
        heap = [pair for pair in waiting if pair >= 0]
        heapify(heap)
        while heap:
            pair = heappop(heap)
            left = pair % size
            if waiting[left] != pair:  # one of the two has merged with another since
                continue
            right = after[left]
            parts[left] = merged = parts[left] + parts[right]
            parts[right] = b""
            waiting[left] = waiting[right] = -1
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (rank := rank_of(merged + parts[following])) is not None:
                    waiting[left] = pair = rank * size + left
                    heappush(heap, pair)
            if (previous := before[left]) >= 0:
                if (rank := rank_of(parts[previous] + merged)) is not None:
                    waiting[previous] = pair = rank * size + previous
                    heappush(heap, pair)
                else:
                    waiting[previous] = -1
        return [rank_of(part) for part in parts if part]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, each match of the pattern on its own.

        No match runs over a single space or newline between words, so texts without longer white space are looked up
        word by word.
        """
        words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        parts = [None] if "\0" in text else list(map(self.words.__getitem__, words))
        ids = np.frombuffer(self._split(text) if None in parts else b"".join(parts), np.int32)
        for table in (self.known, self.words):
            if len(table) > REMEMBERED:
                table.clear()
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class _Remembered(dict):
    """Results of a function by its argument."""

    def __init__(self, function: Callable[[str], bytes | None]) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes | None:
        self[key] = value = self.function(key)
        return value


@lru_cache(maxsize=2)
def read_ranks(ranks: bytes) -> ByteBpe:
    """The encoder of a rank file: a line per token, its bytes in base 64 and its rank."""
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


def shared_ranks(spark: SparkSession, path: str) -> Broadcast:
    """A rank file, read once here and sent to the executors; its size does not depend on the data."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _with_column(rows: DataFrame, source: str, name: str, kind: DataType, make) -> DataFrame:
    """Append the column ``name``, made from whole Arrow columns of ``source``; it replaces one of that name."""
    rows = rows.drop(name)
    at = rows.columns.index(source)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (part.append_column(name, column) for part, column in make(batch, at))

    return rows.mapInArrow(work, StructType([*rows.schema.fields, StructField(name, kind)]))


def encode(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole ``text``; null and empty texts have none."""

    def make(batch: pa.RecordBatch, at: int) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        encoder = read_ranks(ranks.value)
        for part in text_slices([batch], at, SLICE_BYTES):
            ids = [encoder.encode(text or "") for text in part.column(at).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield part, pa.ListArray.from_arrays(ends, np.concatenate(ids))

    return _with_column(docs, "text", "ids", ArrayType(IntegerType()), make)


def decode(rows: DataFrame, ranks: Broadcast) -> DataFrame:
    """``rows`` with ``decoded``, the bytes of the token ids in ``ids``; null stays null."""

    def make(batch: pa.RecordBatch, at: int) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        decoder = read_ranks(ranks.value)
        yield batch, pa.array([decoder.decode(ids.values.to_numpy()) if ids.is_valid else None
                               for ids in batch.column(at)], pa.binary())

    return _with_column(rows, "ids", "decoded", BinaryType(), make)
