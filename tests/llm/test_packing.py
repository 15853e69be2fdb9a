import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglathe.llm.packing import BestFit, packed, sequences, shared_tokenizer, token_pieces
from tests.llm.corpus import ODD_TEXTS, documents, words

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    rng = random.Random(6)
    mixed = ["".join(rng.choices("aeEnT  \n\t'.,!0İé日̇́ß-", k=rng.randrange(200))) for _ in range(200)]
    return [*ODD_TEXTS, *mixed, "it's <|endoftext|> now, isn't it?!", *(" ".join(words(rng, rng.randrange(900))) for _ in range(90))]


def test_pieces_hold_the_tokenizers_ids_and_sequences_hold_the_pieces(spark):
    library = Tokenizer.from_file(FILE)
    library.encode_special_tokens = True
    docs = documents(spark, texts()).selectExpr("*", "1 as ids", "2 as piece")
    pieces = token_pieces(docs, shared_tokenizer(spark, FILE), capacity=256, end_id=7)
    rows = packed(pieces, 256).collect()
    ids, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        own = np.frombuffer(r.ids, np.uint32).tolist()
        assert len(own) == r.length and r.start == len(ids.setdefault(r.doc_id, [])) and r.start % 256 == 0
        ids[r.doc_id] += own
        places.setdefault(r.sequence_id, []).append((r.offset, r.length, bytes(r.ids)))
    for i, text in enumerate(texts()):
        assert ids[i] == [*library.encode(text or "", add_special_tokens=False).ids, 7]
    for own in places.values():
        own.sort()
        assert [offset for offset, _, _ in own] == np.cumsum([0, *(n for _, n, _ in own)])[:-1].tolist()
        assert sum(n for _, n, _ in own) <= 256
    assert len(places) <= 1.02 * sum(map(len, ids.values())) / 256 + 1
    whole = {r.sequence_id: bytes(r.ids) for r in sequences(packed(pieces, 256)).collect()}
    assert sum(map(len, whole.values())) == 4 * sum(map(len, ids.values()))


def test_the_fullest_sequence_closes_first():
    bins = BestFit(10, most=2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 3, 1)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0), (2, 8)]


def test_many_tasks_and_empty_table(spark):
    pieces = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("length"))
    rows = packed(pieces, 100, task_pieces=1000)
    assert rows.count() == 5000
    assert rows.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 100").count() == 0
    assert rows.select("sequence_id").distinct().count() < 1.03 * 5000 * 49 / 100
    assert packed(token_pieces(documents(spark, []), shared_tokenizer(spark, FILE))).count() == 0
