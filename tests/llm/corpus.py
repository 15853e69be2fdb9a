"""Small invented corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, count: int, vocabulary: int = 400) -> list[str]:
    """Made-up words, drawn evenly."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def documents(spark: SparkSession, texts: dict | list) -> DataFrame:
    """A documents table; a list gives the ids 0, 1, ..."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame([(i, t, "en", "made", None if t is None else len(t)) for i, t in pairs], DOCUMENTS)


ODD_TEXTS = [None, "", " \t\n", "one", "a b c d", "the same words", "x " * 40, "Ünï cødé \U0001f600 text", "\n\n\nA\n\n",
             "long " + "y" * 70_000]
