"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage before it kept. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.llm.language_id import UNKNOWN, identify_language, language_profiles, with_letters
from loglathe.llm.line_dedup import drop_shared_lines
from loglathe.llm.near_dedup import without_near_duplicates
from loglathe.llm.queries import packed_documents
from loglathe.llm.substring_dedup import cut_repeated_passages
from loglathe.llm.tables import read_table, stored


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, text, row), so that no column of theirs meets one that an operator adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents of ``_packed`` rows with new texts and their lengths."""
    made = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return rows.select([made.get(name, F.col("row").getField(name)).alias(name) for name in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: those without any letter.

    Which language is recognised, and with what score, does not matter. Without any labelled document there is
    nothing to learn languages from; texts with a letter then stay too.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return with_letters(docs)
    named = identify_language(_packed(docs), profiles)
    return named.where(F.col("language.name") != UNKNOWN).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines of at least 40 characters that five or more documents share, but for their last holder."""
    return _with_text(drop_shared_lines(_packed(docs)), F.col("lines.kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group whose shingles overlap by 80 % or more."""
    return without_near_duplicates(_packed(docs), percent=80).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 13 or more words that an earlier document holds; other texts stay as they are."""
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col("text"))
    return _with_text(cut_repeated_passages(_packed(docs)), text, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the remaining texts and place them in sequences of 2,048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``tables_dir``; each result is stored before the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
