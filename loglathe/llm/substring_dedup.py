"""Removal of word passages that an earlier document already holds.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. A window counts as repeated
when a document with a smaller id holds it too; repeated windows of a document merge into
maximal spans of words to cut.

One row per window would move several times the corpus through the shuffle, so a task sends,
for each slice of documents and each range of hashes, one row of packed arrays. Windows that
repeat inside a slice are settled there, which also thins out passages that very many documents
share before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglathe.llm.tables import others, text_slices
from loglathe.llm.words import hashed_words, run_hashes

SLICE_BYTES = 8 << 20
GROUP_BYTES = 64 << 20
LAST = np.iinfo(np.int64).max

PACKED = "bucket long, slice long, windows binary, docs binary, places binary, texts binary"
SPANS = "id_key long, text_key long, starts array<int>, stops array<int>"
CUT = "kept string, n_words long, n_removed long"


def packed(values: np.ndarray) -> bytes:
    """Slowly growing integers as compressed differences."""
    return zstandard.compress(np.diff(values, prepend=0).astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    """The integers of ``packed``."""
    return np.cumsum(_columns(data).view(np.int64))


def _columns(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).reshape(-1)


def later_repeats(windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows also start in a document with a smaller id."""
    order = np.lexsort((docs, windows))
    hashes, owners = windows[order], docs[order]
    new = np.ones(len(order), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    first = owners[new][np.cumsum(new) - 1]
    repeats = np.zeros(len(order), bool)
    repeats[order] = owners > first
    return repeats


def repeated_spans(docs: DataFrame, size: int = 13) -> DataFrame:
    """Spans of words to cut: one row per (id, text) that has any.

    ``id_key`` is ``doc_id`` (null: the largest long) and ``text_key`` the ``xxhash64`` of the text;
    ``starts`` and ``stops`` number the document's words from 0, stops exclusive.
    """
    spark = docs.sparkSession
    keyed = docs.select(*_keys(), "text")
    volume = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-volume // GROUP_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows in text_slices(batches, 2, SLICE_BYTES):
            words = hashed_words(rows.column(2))
            windows, at = run_hashes(words, size)
            if not len(at):
                continue
            ids, texts = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            owners = np.repeat(ids, np.diff(words.first))[at]
            settled = later_repeats(windows, owners)
            out = [(number % buckets, number, None, packed(ids), packed(at[settled]),
                    np.concatenate([texts, words.first]).tobytes())]
            windows, owners, at = windows[~settled], owners[~settled], at[~settled]
            bucket = windows % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            numbers, begins = np.unique(bucket[order], return_index=True)
            for value, part in zip(numbers, np.split(order, begins[1:]), strict=True):
                rest = (windows[part] // np.uint64(buckets)).view(np.uint8).reshape(-1, 8).T
                out.append((int(value), number, zstandard.compress(rest.tobytes(), 1), packed(owners[part]),
                            packed(at[part]), None))
            yield _batch(out)
            number += 1

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        found, sent = rows[rows.windows.isna()], rows[rows.windows.notna()]
        if len(sent):
            windows = np.concatenate([_columns(x).view(np.uint64) for x in sent.windows])
            owners = [unpacked(x) for x in sent.docs]
            repeats = np.split(later_repeats(windows, np.concatenate(owners)), np.cumsum([len(x) for x in owners])[:-1])
            places = [packed(unpacked(x)[y]) if y.any() else None for x, y in zip(sent.places, repeats, strict=True)]
            sent = sent.assign(places=places, windows=None, docs=None)
            found = pd.concat([found, sent[sent.places.notna()]])
        return found

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows.texts.notna()].iloc[0]
        ids = unpacked(head.docs)
        both = np.frombuffer(head.texts, np.int64)
        texts, first = both[:len(ids)], both[len(ids):]
        at = np.sort(np.concatenate([unpacked(x) for x in rows.places]))
        doc = np.searchsorted(first, at, "right") - 1
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] > at[:-1] + size) | (doc[1:] != doc[:-1])
        starts, stops = at[new], at[np.append(new[1:], True)[:len(at)]] + size
        doc = doc[new]
        owners, begins = np.unique(doc, return_index=True)
        by_doc = [pd.Series(np.split((x - first[doc]).astype(np.int32), begins[1:]) if len(doc) else [], dtype=object)
                  for x in (starts, stops)]
        return pd.DataFrame({"id_key": ids[owners], "text_key": texts[owners], "starts": by_doc[0], "stops": by_doc[1]})

    return (keyed.mapInArrow(pack, PACKED)
            .groupBy("bucket").applyInPandas(settle, PACKED)
            .groupBy("slice").applyInPandas(spans, SPANS))


def _keys() -> list:
    return [F.coalesce("doc_id", F.lit(int(LAST))).alias("id_key"), F.xxhash64("text").alias("text_key")]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
    names = ["bucket", "slice", "windows", "docs", "places", "texts"]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def cut_words(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    """The words outside the spans, joined by one space, and the counts of all and of cut words."""
    out = []
    for text, begins, ends in zip(texts, starts, stops, strict=True):
        words = (text or "").encode().split()
        kept = words
        if begins is not None:
            kept, last = [], 0
            for begin, end in zip(begins, ends, strict=True):
                kept += words[last:begin]
                last = end
            kept += words[last:]
        out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
    return pd.DataFrame(out, columns=["kept", "n_words", "n_removed"])


def cut_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` with a struct ``cut``: the kept words joined by one space, ``n_words``, ``n_removed``.

    A word goes when it lies in a window of ``size`` words that also starts in a document with
    a smaller ``doc_id``; windows are judged on the input. Null texts have no words. Rows with a null
    ``doc_id`` come after all others. Rows that share a ``doc_id`` never cut each other, so
    exact repeats of a row get equal results. Other columns pass through, except one named ``cut``.
    An empty table gives an empty result.
    """
    keyed = docs.select(F.struct("*").alias("doc"), *_keys())
    spans = repeated_spans(docs, size).groupBy("id_key", "text_key").agg(
        F.first(F.struct("starts", "stops")).alias("spans"))
    joined = keyed.join(spans, ["id_key", "text_key"], "left")
    cut = F.pandas_udf(cut_words, CUT)
    return joined.select(*others(docs, "cut"), cut("doc.text", "spans.starts", "spans.stops").alias("cut"))
