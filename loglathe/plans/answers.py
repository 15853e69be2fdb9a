"""Questions and answers of the forum: word search over posts, waiting times per tag, and the
standing of members who answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.operators.summaries import exact_medians
from loglathe.plans.common import output_or_scratch
from loglathe.plans.forum import posts
from loglathe.session import checkpoint_root

QUESTION = 1
DAMPING = 0.85


def latest_posts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``id`` and the given columns of each post, from its version with the greatest file name and line number."""
    version = F.struct("file_name", "line_no", *columns)
    return rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(version).alias("_v")) \
        .select("id", *[F.col("_v")[c].alias(c) for c in columns])


def text_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; tags and character references separate words."""
    plain = F.regexp_replace(text, r"<[^>]*+>|&#?[A-Za-z0-9]++;", " ")
    return F.coalesce(F.transform(F.regexp_extract_all(plain, F.lit(r"([\p{L}\p{Nd}]+)"), 1), F.lower),
                      F.array().cast("array<string>"))


def word_weights(documents: DataFrame) -> DataFrame:
    """``word, post_id, occurrences, weight`` for rows of ``id`` and ``words``; rare words weigh more.

    How many posts hold a word comes from a join rather than a window, so that the postings of a frequent word
    can be split over tasks.
    """
    total = documents.count()
    postings = documents.select(F.col("id").alias("post_id"), F.explode("words").alias("word")) \
        .groupBy("word", "post_id").agg(F.count(F.lit(1)).alias("occurrences"))
    holders = documents.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word") \
        .agg(F.count(F.lit(1)).alias("_posts"))
    return postings.join(holders, "word").select(
        "word", "post_id", "occurrences", (F.col("occurrences") * F.ln(F.lit(float(total)) / F.col("_posts"))).alias("weight"))


def post_search_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the word index of all posts, ordered by word, in place of any earlier one; return it."""
    checkpoint_root(spark)
    documents = latest_posts(posts(spark, tables_dir), ["title", "body"]).select(
        "id", F.concat(text_words(F.col("title")), text_words(F.col("body"))).alias("words")).checkpoint()
    path = output_or_scratch(spark, output, "post_words")
    word_weights(documents).repartitionByRange("word", "post_id").sortWithinPartitions("word", "post_id") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def search_posts(spark: SparkSession, index_path: str, words: list[str], k: int = 10) -> DataFrame:
    """The ``k`` posts with the greatest summed weight of the given words; ties go to the smaller id."""
    wanted = sorted({w.lower() for w in words})
    return spark.read.parquet(index_path).where(F.col("word").isin(wanted)).groupBy("post_id") \
        .agg(F.sum("weight").alias("weight")).orderBy(F.desc("weight"), "post_id").limit(k)


def answer_times(entries: DataFrame) -> DataFrame:
    """Questions, answered questions and median wait in seconds per tag and year."""
    questions = entries.where((F.col("post_type_id") == QUESTION) & F.col("creation_date").isNotNull()) \
        .select("id", F.col("creation_date").alias("asked"), "tags")
    answers = entries.where(F.col("post_type_id") != QUESTION).select("parent_id", F.col("creation_date").alias("told"))
    waits = questions.join(answers, (F.col("id") == F.col("parent_id")) & (F.col("told") >= F.col("asked"))) \
        .groupBy("id").agg((F.min(F.timestamp_diff("MILLISECOND", F.col("asked"), F.col("told"))) / 1000.0).alias("wait"))
    names = F.array_distinct(F.transform(F.regexp_extract_all("tags", F.lit("<([^<>]+)>"), 1), F.lower))
    tagged = questions.join(waits, "id", "left").select(
        F.explode(names).alias("tag"), F.year("asked").alias("year"), "wait").checkpoint()
    counts = tagged.groupBy("tag", "year").agg(F.count(F.lit(1)).alias("questions"), F.count("wait").alias("answered"))
    medians = exact_medians(tagged, ["tag", "year"], "wait").withColumnRenamed("median", "median_wait")
    return counts.join(medians, ["tag", "year"], "left")


def tag_answer_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long questions wait for their first answer, and how many get one, per tag and year."""
    checkpoint_root(spark)
    return answer_times(latest_posts(posts(spark, tables_dir), ["post_type_id", "parent_id", "creation_date", "tags"])
                        .checkpoint())


def endorsements(entries: DataFrame) -> DataFrame:
    """``asker, answerer, times``: how often one member answered questions of another."""
    questions = entries.where(F.col("post_type_id") == QUESTION).select("id", F.col("owner_user_id").alias("asker"))
    answers = entries.where(F.col("post_type_id") != QUESTION).select("parent_id", F.col("owner_user_id").alias("answerer"))
    return answers.join(questions, F.col("parent_id") == F.col("id")).where(F.col("asker") != F.col("answerer")) \
        .groupBy("asker", "answerer").agg(F.count(F.lit(1)).alias("times"))


def member_scores(links: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """``user_id, endorsements, score`` of all members in ``links``; the scores sum to 1.

    A member passes most of their score on to those who answer them, in proportion to the answers. Rounds repeat until no
    score changes by more than ``tolerance`` of itself. Each round is checkpointed; only sums reach the driver.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    given = links.groupBy(F.col("asker").alias("user_id")).agg(F.sum("times").alias("given"))
    shares = links.join(given, F.col("asker") == F.col("user_id")) \
        .select("asker", "answerer", (F.col("times") / F.col("given")).alias("share")).checkpoint()
    members = links.select(F.col("asker").alias("user_id"), F.col("times").alias("given"), F.lit(0).alias("received")) \
        .unionByName(links.select(F.col("answerer").alias("user_id"), F.lit(0).alias("given"),
                                  F.col("times").alias("received"))) \
        .groupBy("user_id").agg((F.sum("given") == 0).alias("silent"), F.sum("received").alias("endorsements")).checkpoint()
    n = max(members.count(), 1)
    scores = members.withColumn("score", F.lit(1.0 / n))
    kept = F.sum(F.when(F.col("silent"), F.col("score")))
    silent, change = scores.agg(kept).first()[0] or 0.0, 1.0
    while change > tolerance:
        passed = shares.join(scores.select("user_id", "score"), F.col("asker") == F.col("user_id")) \
            .groupBy("answerer").agg(F.sum(F.col("score") * F.col("share")).alias("passed"))
        score = F.lit((1 - DAMPING + DAMPING * silent) / n) + DAMPING * F.coalesce("passed", F.lit(0.0))
        moved = scores.join(passed, F.col("user_id") == F.col("answerer"), "left").select(
            "user_id", "silent", "endorsements", F.abs(score / F.col("score") - 1).alias("change"), score.alias("score")) \
            .checkpoint()
        change, silent = (v or 0.0 for v in moved.agg(F.max("change"), kept).first())
        scores = moved.drop("change")
    return scores.select("user_id", "endorsements", "score")


def answerer_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank members by how much those whose questions they answer are relied on themselves."""
    checkpoint_root(spark)
    entries = latest_posts(posts(spark, tables_dir), ["post_type_id", "parent_id", "owner_user_id"]).checkpoint()
    return member_scores(endorsements(entries))
