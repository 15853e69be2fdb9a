"""Removal of lines that many documents share, such as menus, footers and licence texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.llm.tables import others, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE = " \t\n\x0b\x0c\r"
ROW = ["id_key", "text_key"]


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A to Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, UPPER.lower())


def without_positions(text: Column, dropped: Column) -> Column:
    """The lines of ``text`` except those at the sorted positions ``dropped``, joined by newlines.

    Copies the runs between dropped positions, so the work is linear in the lines of a text.
    """

    def joined(both: Column) -> Column:
        def run(k: Column) -> Column:
            begin = F.when(k == 0, 0).otherwise(F.get(both["dropped"], k - 1) + 1)
            end = F.coalesce(F.get(both["dropped"], k), F.size(both["lines"]))
            return F.slice(both["lines"], begin + 1, end - begin)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(both["dropped"])), run)), "\n")

    once = F.array(F.struct(F.split(text, "\n", -1).alias("lines"), dropped.alias("dropped")))
    return F.when(dropped.isNull(), text).otherwise(F.transform(once, joined)[0])


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` with a struct ``lines``: the ``kept`` text, ``n_lines`` and ``n_dropped``.

    Lines whose key (see ``line_key``) has at least ``min_chars`` characters and occurs in at least
    ``min_documents`` documents go, except in the document with the largest ``doc_id`` that holds the key.
    The other lines keep their order. A null or empty text is one empty line. Documents are told apart
    by ``doc_id``: rows repeated under one id count once and share their fate; a null id counts as one
    document before all others. Other columns pass through, except one named ``lines``. An empty table gives an
    empty result.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct("*").alias("doc"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id_key"),
                        F.xxhash64(text).alias("text_key"))
    exploded = docs.select(
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id_key"), F.xxhash64(text).alias("text_key"),
        F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    hashed = stored(
        exploded.where(F.char_length("line") >= min_chars).withColumn("key", line_key(F.col("line")))
        .where(F.char_length("key") >= min_chars)
        .select(*ROW, "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    # Stored first, so that the join can split a line that very many documents hold.
    shared = stored(hashed.select("h1", "h2", "id_key").distinct().groupBy("h1", "h2")
                    .agg(F.count("*").alias("holders"), F.max("id_key").alias("last"))
                    .where(F.col("holders") >= min_documents).select("h1", "h2", "last"), "shared-lines")
    dropped = (hashed.join(shared, ["h1", "h2"]).where("id_key <> last").groupBy(*ROW)
               .agg(F.array_sort(F.collect_set("position")).alias("dropped")))
    result = F.struct(without_positions(F.coalesce("doc.text", F.lit("")), F.col("dropped")).alias("kept"),
                      F.size(F.split(F.coalesce("doc.text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
                      F.size(F.coalesce("dropped", F.array().cast("array<int>"))).cast("long").alias("n_dropped"))
    return keyed.join(dropped, ROW, "left").select(*others(docs, "lines"), result.alias("lines"))
