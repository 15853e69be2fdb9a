"""Packing of tokenised documents into sequences of fixed length.

Pieces are placed online: each goes to the open sequence with the least free space that still holds it.
A bitset keyed by free space finds that sequence. Only a fixed number of sequences stay open; when one more is needed
the fullest closes first.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loglathe.llm.tables import text_slices

SLICE_BYTES = 4 << 20
REMEMBERED = 1_500_000
OPEN_SEQUENCES = 8192
#: Pieces that one task packs, and pieces between two runs from long to short.
TASK_PIECES, RUN_PIECES = 1 << 18, 1 << 13
PIECES = "doc_id long, piece int, start long, length long, ids binary"


class WordIds(dict):
    """Token ids of words by a tokenizer that drops white space and treats the words between it on their own.

    Maps words to their ids as little-endian 32-bit integers and remembers them. Words of letters need none of the
    tokenizer's patterns and go straight to its model, in lower case and with their bytes spelled as characters.
    """

    def __init__(self, tokenizer: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        spelled = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: spelled.pre_tokenize_str(chr(i))[0][0][-1] for i in range(128, 192)}
        self.letters |= {i: chr(i) for i in range(192, 256)}

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,;:!?")
        plain = core.lower()
        if not plain.isalpha() or "Σ" in core:  # a final sigma would change its form
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            self[word] = data = np.array(ids, np.uint32).tobytes()
            return data
        if not plain.isascii():
            plain = unicodedata.normalize("NFC", plain).encode().decode("latin-1").translate(self.letters)
        data = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(plain)])
        if len(core) < len(word):
            data += self[word[len(core):]]
        self[word] = data
        return data

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(tokenizer: str) -> WordIds:
    """The encoder of a tokenizer's JSON description."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(tokenizer)


def shared_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file, read once here and sent to the executors; its size does not depend on the data."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def token_pieces(docs: DataFrame, tokenizer: Broadcast, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every whole text plus ``end_id``, cut into pieces where longer than ``capacity``.

    One row per piece: ``doc_id``, its number ``piece``, the ``start`` in the document, ``length``, and ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer.value), np.uint32(end_id).tobytes()
        for rows in text_slices(batches, 1, SLICE_BYTES):
            out = []
            for doc, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
                ids = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc, piece, at // 4, len(part) // 4, part))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


class BestFit:
    """Open sequences of ``capacity`` tokens, at most ``most`` at a time."""

    def __init__(self, capacity: int, most: int) -> None:
        self.capacity, self.most, self.open, self.made = capacity, most, 0, 0
        self.free = 0  # bit n: some open sequence has n tokens of free space
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.free &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset of a piece."""
        if fits := self.free >> length:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.made
            self.made += 1
        if left := free - length:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def packed(pieces: DataFrame, capacity: int = 2048, open_sequences: int = OPEN_SEQUENCES,
           task_pieces: int = TASK_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that holds each and its ``offset`` there.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and is read twice, so store it first if it is costly.
    The number of tasks follows the number of pieces. A task takes its pieces in random runs, each from long to short:
    the short ones fill up what the long ones leave, and few sequences stay partly empty. An empty table gives an empty
    result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    count = pieces.count()
    tasks, runs = max(1, -(-count // task_pieces)), -(-count // RUN_PIECES)
    at = pieces.columns.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sequences = TaskContext.get().partitionId() << 40, BestFit(capacity, open_sequences)
        for batch in batches:
            places = np.array([sequences.place(n) for n in batch.column(at).to_pylist()], np.int64).reshape(-1, 2)
            yield (batch.append_column("sequence_id", pa.array(places[:, 0] + task))
                   .append_column("offset", pa.array(places[:, 1])))

    run = F.pmod(F.xxhash64(*(c for c, kind in pieces.dtypes if "map" not in kind)), F.lit(max(1, runs // tasks)))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    for field in schema.fields:
        field.nullable = True
    return pieces.repartition(tasks).sortWithinPartitions(run, F.desc("length")).mapInArrow(place, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids`` joined in order of their offsets."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.array_join(F.transform(parts, lambda p: F.hex(p["ids"])), "").alias("ids")
                                             ).select("sequence_id", F.unhex("ids").alias("ids"))
