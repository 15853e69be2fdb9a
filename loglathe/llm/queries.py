"""The operators over their whole tables, with production parameters and digests of long results.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglathe.llm import byte_bpe
from loglathe.llm.language_id import identify_language, language_profiles
from loglathe.llm.line_dedup import drop_shared_lines
from loglathe.llm.mixing import mixed, word_count
from loglathe.llm.near_dedup import near_duplicates
from loglathe.llm.packing import packed, shared_tokenizer, token_pieces
from loglathe.llm.phrases import fingerprints, likeness, with_next_text
from loglathe.llm.quality import fit_quality, score_quality
from loglathe.llm.resampling import bucket_gains, with_draw_rank, with_importance
from loglathe.llm.sharding import balanced_map, record_size, sharded, slot_loads, store_map, virtual_slot
from loglathe.llm.substring_dedup import cut_repeated_passages
from loglathe.llm.tables import read_table, stored
from loglathe.llm.vector_search import scaled_vectors, top_inner_products
from loglathe.session import scratch_path


def _id_remainder(parts: int) -> Column:
    """CRC-32 of the decimal ``doc_id`` modulo ``parts``; splits documents into folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(-1))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = scaled_vectors(read_table(spark, tables_dir, "embeddings"), factor=256)
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its shingle count, its group of near duplicates at 85 %, and whether it stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, with the place of every document in its shard."""
    docs = read_table(spark, tables_dir, "documents")
    records = docs.select("doc_id", record_size().alias("size"), virtual_slot().alias("virtual_slot"),
                          F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    slot_map = store_map(balanced_map(slot_loads(records), shards=16), scratch_path(spark, "slot-map"), version=0)
    return sharded(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text, and of the text with its second half replaced by the start of the next one."""

    def compare(rows: list[tuple]) -> pd.DataFrame:
        edited = [text[:len(text) - len(text) // 2] + after[:len(text) // 2] for _, text, after in rows]
        texts = list(dict.fromkeys([*(text for row in rows for text in row[1:]), *edited]))
        prints = dict(zip(texts, fingerprints([text.encode() for text in texts]), strict=True))
        out = [(doc, len(text), hashlib.sha256(new.encode()).hexdigest(), prints[text], prints[new],
                likeness(prints[text], prints[new]), likeness(prints[text], prints[after]))
               for (doc, text, after), new in zip(rows, edited, strict=True)]
        return pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                          "near_edited", "near_next"]).astype({"doc_id": "Int64"})

    return with_next_text(
        read_table(spark, tables_dir, "documents"), compare, "doc_id long, n_chars long, edited_sha256 string, "
        "fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, learned from three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _id_remainder(4) == 2
    named = identify_language(docs.drop("lang"), language_profiles(docs.where(~held_out)))
    return named.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score")


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the byte-level BPE ids of every text and of the bytes they decode to."""
    ranks = byte_bpe.shared_ranks(
        spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks).drop("text"), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"), tokenizers)


def packed_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``docs`` tokenised and packed; the ids themselves are left out but for their CRC-32."""
    tokenizer = shared_tokenizer(
        docs.sparkSession, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = token_pieces(docs, tokenizer, capacity=2048, end_id=0)
    return packed(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), capacity=2048)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every text, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _id_remainder(5) == 0
    scored = score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because many documents share them, digest of the kept text."""
    docs = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                             min_chars=40, min_documents=5)
    return docs.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words cut as repeats of earlier documents, digest of the kept words."""
    docs = cut_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"), size=13)
    return docs.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and the tenth of all documents drawn by it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weighed = with_importance(docs, bucket_gains(docs, read_table(spark, tables_dir, "benchmark")))
    drawn = with_draw_rank(weighed.drop("text"), percent=10, min_words=20)
    return drawn.select("doc_id", "importance.n_features", "importance.weight", "importance.score",
                        F.col("draw_rank").cast("long").alias("rank"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix that weighs the sources 1, 2, 3, 1, 2, 3, ... by name."""
    docs = read_table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    place = F.row_number().over(Window.partitionBy().orderBy(F.asc_nulls_last("source")))
    weights = sized.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))
    return mixed(sized, weights, max_repeats=3).select("doc_id", "size", "source_size", "target", "taken", "source")
