import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from loglathe.llm.byte_bpe import PATTERN, PerfectHash, decode, encode, read_ranks, shared_ranks
from tests.llm.corpus import ODD_TEXTS, documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    rng = random.Random(4)
    letters = "aaeeinst  \n\t'ßéñ0189.,!?-日本\U0001f680́ "
    return [*ODD_TEXTS, *("".join(rng.choices(letters, k=rng.randrange(300))) for _ in range(300)),
            "We'll see: it's 2,345.67   and\n\n more <|endoftext|>", "a" * 3000, "ab" * 500]


def test_ids_equal_the_library_and_decode_to_the_text(library):
    with open(RANKS, "rb") as file:
        encoder = read_ranks(file.read())
    for text in texts():
        ids = encoder.encode(text or "")
        assert ids.tolist() == library.encode_ordinary(text or "")
        assert encoder.decode(ids) == (text or "").encode()


def test_perfect_hash_fills_all_slots():
    values = {f"key {i}".encode(): i for i in range(5000)}
    table = PerfectHash(values)
    assert sorted(table.values) == list(range(5000))
    assert all(table.get(k) == v for k, v in values.items())
    assert all(table.get(f"other {i}".encode()) == -1 for i in range(5000))


def test_columns(spark, library):
    ranks = shared_ranks(spark, RANKS)
    docs = documents(spark, texts()).selectExpr("*", "1 as ids", "2 as decoded")
    rows = decode(encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts())
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "") and bytes(row.decoded) == (row.text or "").encode()
    empty = decode(encode(documents(spark, []), ranks), ranks)
    assert empty.count() == 0 and np.array(empty.columns)[-2:].tolist() == ["ids", "decoded"]
