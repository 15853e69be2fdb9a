"""Forum dumps (users, posts, comments as XML row lines): ingest, summaries,
binning, nesting, anonymising, sampling, generation and Bloom filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglathe.functions.staging import with_evaluated_once
from loglathe.functions.text import comma_tokens, whitespace_tokens
from loglathe.functions.time import iso_millis_time, iso_text
from loglathe.functions.xml import element, is_xml_row, xml_attribute_map, xml_row_struct
from loglathe.operators.binning import tag_and_keyword_bins, write_binned
from loglathe.operators.bloom import BloomFilter, build_bloom, load_bloom, rows_with_member_token
from loglathe.operators.filters import sample_percent
from loglathe.operators.nesting import attach, children_by_parent
from loglathe.operators import ordering
from loglathe.operators.ordering import dense_index, top_k
from loglathe.operators.summaries import histogram, histogram_median_stddev, median_stddev
from loglathe.plans.common import output_or_scratch, write_split_outcome, written_once
from loglathe.session import checkpoint_root
from loglathe.sources.tables import read_table

# Attribute name, output column, type: "long", "int", "time" or "text".
USER_ATTRS = [("Id", "id", "long"), ("Reputation", "reputation", "int"), ("CreationDate", "creation_date", "time"),
              ("DisplayName", "display_name", "text"), ("LastAccessDate", "last_access_date", "time"),
              ("Location", "location", "text"), ("Views", "views", "int"), ("UpVotes", "up_votes", "int"),
              ("DownVotes", "down_votes", "int")]
POST_ATTRS = [("Id", "id", "long"), ("PostTypeId", "post_type_id", "int"), ("ParentId", "parent_id", "long"),
              ("CreationDate", "creation_date", "time"), ("Score", "score", "int"), ("Body", "body", "text"),
              ("OwnerUserId", "owner_user_id", "long"), ("Title", "title", "text"), ("Tags", "tags", "text")]
COMMENT_ATTRS = [("Id", "id", "long"), ("PostId", "post_id", "long"), ("Score", "score", "int"),
                 ("Text", "text", "text"), ("CreationDate", "creation_date", "time"), ("UserId", "user_id", "long")]
COMMENT_FIELDS = ["id", "score", "text", "creation_date", "user_id"]
COMMENT_STRUCT = "struct<id:bigint,score:int,text:string,creation_date:timestamp_ntz,user_id:bigint>"


def _typed(value: Column, kind: str) -> Column:
    if kind in ("long", "int"):
        cast = "bigint" if kind == "long" else "int"
        return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast(cast))
    if kind == "time":
        return iso_millis_time(value)
    return value


def parse_rows(lines: DataFrame, attrs: list[tuple[str, str, str]]) -> DataFrame:
    """Typed columns for every line plus ``is_row``; keeps ``file_name``, ``line_no`` and ``line``."""
    parsed = with_evaluated_once(lines, xml_row_struct(F.col("line"), [a for a, _, _ in attrs]), "_x",
                                 ["file_name", "line_no", "line"])
    ok = F.coalesce(is_xml_row(F.col("line"), F.col("_x")), F.lit(False))
    flagged = parsed.select("file_name", "line_no", "line", "_x", ok.alias("is_row"))
    return flagged.select("file_name", "line_no", "line", "is_row",
                          *[F.when(F.col("is_row"), _typed(F.col("_x")["_" + a], kind)).alias(name)
                            for a, name, kind in attrs])


def rows_of(lines: DataFrame, attrs) -> DataFrame:
    return parse_rows(lines, attrs).where("is_row").drop("is_row")


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_of(read_table(spark, tables_dir, "forum_users"), USER_ATTRS)


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_of(read_table(spark, tables_dir, "forum_posts"), POST_ATTRS)


def comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_of(read_table(spark, tables_dir, "forum_comments"), COMMENT_ATTRS)


def row_attributes(lines: DataFrame) -> DataFrame:
    """Every well-formed row line with all its attributes as a map of decoded text.

    The open-ended form of row parsing, for dumps whose attribute set is not
    fixed; lines that are not rows are left out.
    """
    attrs = xml_attribute_map(F.col("line"))
    return with_evaluated_once(lines, attrs, "attributes", ["file_name", "line_no"]) \
        .where(F.col("attributes").isNotNull())


def ingest_rows(lines: DataFrame, attrs, output: str) -> str:
    """Write typed rows and quarantined non-row lines in one pass; return the rows folder."""
    parsed = parse_rows(lines, attrs).withColumn("reject_reason", F.when(~F.col("is_row"), F.lit("not_a_row")))
    cols = ["file_name", "line_no"] + [name for _, name, _ in attrs]
    records, _ = write_split_outcome(parsed, "is_row", cols, ["line", "reject_reason"], output)
    return records


def _ingest(spark, tables_dir, table, attrs, output, name):
    out = output_or_scratch(spark, output, name)
    records = ingest_rows(read_table(spark, tables_dir, table), attrs, out)
    return spark.read.parquet(records).select("file_name", "line_no", *[n for _, n, _ in attrs])


def ingest_forum_users(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parse the user dump into typed rows and a quarantine; return the rows."""
    return _ingest(spark, tables_dir, "forum_users", USER_ATTRS, output, "forum_users")


def ingest_forum_posts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parse the post dump into typed rows and a quarantine; return the rows."""
    return _ingest(spark, tables_dir, "forum_posts", POST_ATTRS, output, "forum_posts")


def ingest_forum_comments(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parse the comment dump into typed rows and a quarantine; return the rows."""
    return _ingest(spark, tables_dir, "forum_comments", COMMENT_ATTRS, output, "forum_comments")


# The fifty US state codes that a free-text location may name.
STATE_CODES = ("AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ "
               "NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY").split()


def state_label(location: Column, codes: list[str] = STATE_CODES) -> Column:
    """The first whitespace-separated token of the upper-cased location that is a state code.

    ``Unknown`` without one; ``Null or Empty`` for a null or empty location.
    """
    tokens = F.split(F.upper(location), r"[ \t\n\r\f\u000B]")
    first = F.get(F.filter(tokens, lambda t: t.isin(*codes)), 0)
    return (F.when(location.isNull() | (location == F.lit("")), F.lit("Null or Empty"))
            .otherwise(F.coalesce(first, F.lit("Unknown"))))


def user_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per US state found in their location."""
    return users(spark, tables_dir).groupBy(state_label(F.col("location")).alias("label")) \
        .agg(F.count(F.lit(1)).alias("users"))


def user_state_reputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, mean and highest reputation per US state label."""
    return users(spark, tables_dir).groupBy(state_label(F.col("location")).alias("label")).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("reputation").cast("double")).alias("average_reputation"),
        F.max("reputation").alias("max_reputation"))


def users_by_access_year(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write each user row's original line into the folder of its last-access year."""
    u = users(spark, tables_dir).where(F.col("last_access_date").isNotNull()) \
        .withColumn("year", F.year("last_access_date"))
    out = output_or_scratch(spark, output, "users_by_year")
    return write_binned(u.select("file_name", "line_no", "id", "line", "year"), "year", out).select(
        "file_name", "line_no", "year", "id")


TAG_BINS = ["hadoop", "hive", "pig", "hbase"]
BODY_KEYWORDS = ["hadoop"]


def posts_by_tag_bins(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Route posts to ``<tag>-tag`` and ``hadoop-post`` bins; write one folder per bin."""
    p = posts(spark, tables_dir)
    binned = p.select("file_name", "line_no", "line",
                      F.explode(tag_and_keyword_bins(F.col("tags"), F.col("body"), TAG_BINS, BODY_KEYWORDS))
                      .alias("bin"))
    out = output_or_scratch(spark, output, "post_bins")
    return write_binned(binned, "bin", out).select("file_name", "line_no", "bin")


def posts_per_owner(p: DataFrame) -> DataFrame:
    return p.where(F.col("owner_user_id").isNotNull()).groupBy(F.col("owner_user_id").alias("user_id")) \
        .agg(F.count(F.lit(1)).alias("posts"))


def reputation_per_user(u: DataFrame) -> DataFrame:
    return u.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id")) \
        .agg(F.max("reputation").alias("reputation"))


def activity_bins(p: DataFrame, u: DataFrame) -> DataFrame:
    """Posting users labelled ``below`` or ``above`` the mean posts per posting user.

    The per-owner counts are computed once and checkpointed; the mean is a
    scalar subquery over that table, so the posts are read once.
    """
    checkpoint_root(p.sparkSession)
    counts = posts_per_owner(p).checkpoint()
    mean = counts.select(F.avg(F.col("posts").cast("double"))).scalar()
    joined = counts.join(reputation_per_user(u), "user_id", "left")
    return joined.select("user_id", "posts", "reputation",
                         F.when(F.col("posts") < mean, F.lit("below")).otherwise(F.lit("above")).alias("bin"))


def _write_bins(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").partitionBy("bin").parquet(path)


def user_activity_bins(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Posting users with posts, reputation and activity bin; below and above written apart."""
    bins = activity_bins(posts(spark, tables_dir), users(spark, tables_dir))
    out = output_or_scratch(spark, output, "activity_bins")
    _write_bins(bins, out)
    return spark.read.parquet(out).select("user_id", "posts", "reputation", "bin")


def reputation_by_activity_bin(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Users and mean reputation in the below and above activity bins."""
    bins = user_activity_bins(spark, tables_dir, output)
    return bins.groupBy("bin").agg(F.count(F.lit(1)).alias("users"),
                                   F.avg(F.col("reputation").cast("double")).alias("average_reputation"))


def user_reputation_bins(spark: SparkSession, tables_dir: str, threshold: int = 5000,
                         output: str | None = None) -> DataFrame:
    """Post counts of users with a known reputation, binned at ``threshold``."""
    counts = posts_per_owner(posts(spark, tables_dir))
    rep = reputation_per_user(users(spark, tables_dir)).where(F.col("reputation").isNotNull())
    joined = counts.join(rep, "user_id", "inner").select(
        "user_id", "posts", "reputation",
        F.when(F.col("reputation") < F.lit(threshold), F.lit("below")).otherwise(F.lit("above")).alias("bin"))
    out = output_or_scratch(spark, output, "reputation_bins")
    _write_bins(joined, out)
    return spark.read.parquet(out).select("user_id", "posts", "reputation", "bin")


def comment_arrays(c: DataFrame) -> DataFrame:
    """Per post id: its comments as a sorted array of (id, score, text, creation_date, user_id)."""
    return children_by_parent(c, "post_id", COMMENT_FIELDS, "comments")


def comment_xml(comments_col: Column) -> Column:
    return F.array_join(F.transform(comments_col, lambda c: element("comment", [
        ("Id", c["id"]), ("Score", c["score"]), ("Text", c["text"]),
        ("CreationDate", iso_text(c["creation_date"])),
        ("UserId", c["user_id"])])), "")


def nest_comments(p: DataFrame, c: DataFrame) -> DataFrame:
    nested = attach(p, "id", comment_arrays(c), "comments", COMMENT_STRUCT)
    return nested


def post_attributes() -> list[tuple[str, Column]]:
    """All attributes of a post for its XML element."""
    return [(attr, iso_text(F.col(name)) if kind == "time" else F.col(name)) for attr, name, kind in POST_ATTRS]


def post_comment_nesting(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every post row with its comments nested under it; write one XML line per post."""
    nested = nest_comments(posts(spark, tables_dir), comments(spark, tables_dir))
    xml = element("post", post_attributes(), comment_xml(F.col("comments")))
    out = output_or_scratch(spark, output, "post_comments.xml")
    once = written_once(nested.select("file_name", "line_no", F.col("id").alias("post_id"), "comments",
                                      xml.alias("value")), "nested-posts")
    once.select("value").write.mode("overwrite").text(out)
    return once.drop("value")


ANSWER_STRUCT = f"struct<answer_id:bigint,comments:array<{COMMENT_STRUCT}>,xml:string>"


def question_threads(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Questions with their comments and their answers, each answer with its comments."""
    p = posts(spark, tables_dir)
    per_post = comment_arrays(comments(spark, tables_dir))
    questions = p.where(F.col("post_type_id") == 1)
    answers = p.where((F.col("post_type_id") != 1) & F.col("parent_id").isNotNull())
    answers_nested = attach(answers.drop("line"), "id", per_post, "comments", COMMENT_STRUCT)
    answer_xml = element("answer", post_attributes(), comment_xml(F.col("comments")))
    by_question = answers_nested.groupBy(F.col("parent_id").alias("_parent")).agg(F.sort_array(F.collect_list(
        F.struct(F.col("id").alias("answer_id"), "comments", answer_xml.alias("xml")))).alias("answers"))
    q = attach(questions.drop("line"), "id", per_post, "comments", COMMENT_STRUCT)
    q = attach(q, "id", by_question, "answers", ANSWER_STRUCT)
    inner = F.concat(comment_xml(F.col("comments")), F.array_join("answers.xml", ""))
    plain = F.transform("answers", lambda a: F.struct(a["answer_id"].alias("answer_id"), a["comments"].alias("comments")))
    once = written_once(q.select("file_name", "line_no", F.col("id").alias("question_id"), "comments", plain.alias("answers"),
                                 element("question", post_attributes(), inner).alias("value")), "question-threads")
    out = output_or_scratch(spark, output, "question_threads.xml")
    once.select("value").write.mode("overwrite").text(out)
    return once.drop("value")


def anonymized_comments(c: DataFrame, seed: int, partitions: int | None) -> DataFrame:
    partitions = partitions or int(c.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = c.where(F.col("creation_date").isNotNull())
    shuffled = ordering.shuffle_rows(kept, seed, [F.col("file_name"), F.col("line_no")], partitions)
    return shuffled.select("post_id", "score", "text", F.to_date("creation_date").alias("creation_date"))


def anonymized_xml(df: DataFrame) -> Column:
    return element("row", [("PostId", F.col("post_id")), ("Score", F.col("score")), ("Text", F.col("text")),
                           ("CreationDate", F.col("creation_date").cast("string"))])


def comment_anonymize(spark: SparkSession, tables_dir: str, seed: int = 7, partitions: int | None = None,
                      output: str | None = None) -> DataFrame:
    """Comments without ids, dates cut to the day, written as XML rows in seeded random order.

    The shuffled rows are checkpointed once; the XML files and the returned
    rows both read them, so the shuffle runs once.
    """
    checkpoint_root(spark)
    anon = anonymized_comments(comments(spark, tables_dir), seed, partitions).checkpoint()
    out = output_or_scratch(spark, output, "comments_anonymized.xml")
    anon.select(anonymized_xml(anon).alias("value")).write.mode("overwrite").text(out)
    return anon


def comment_anonymize_and_distinct(spark: SparkSession, tables_dir: str, seed: int = 7, partitions: int | None = None,
                                   output: str | None = None) -> DataFrame:
    """From one read of the comments write the anonymized rows and the distinct commenter ids.

    The parsed comments are persisted (memory and disk) so both writes share
    one scan and parse; the cache is released afterwards.
    """
    from pyspark import StorageLevel

    c = comments(spark, tables_dir).select("file_name", "line_no", "post_id", "score", "text",
                                           "creation_date", "user_id").persist(StorageLevel.MEMORY_AND_DISK)
    out = output_or_scratch(spark, output, "comments_anon_distinct")
    try:
        anon = anonymized_comments(c, seed, partitions)
        anon.select(anonymized_xml(anon).alias("value")).write.mode("overwrite").text(out + "/anonymized")
        c.where(F.col("user_id").isNotNull()).select("user_id").distinct() \
            .write.mode("overwrite").parquet(out + "/user_ids")
    finally:
        c.unpersist()
    return spark.read.parquet(out + "/user_ids")


def comment_sample(spark: SparkSession, tables_dir: str, percent: float = 0.5, seed: int = 7) -> DataFrame:
    """A seeded Bernoulli sample of comment rows; ``percent`` 0.5 means 0.5 %."""
    c = comments(spark, tables_dir)
    return sample_percent(c, percent, seed, ["file_name", "line_no"]).select("file_name", "line_no", "id")


def comment_token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each comma-separated token over all comment texts."""
    c = comments(spark, tables_dir).where(F.col("text").isNotNull())
    return c.select(F.explode(comma_tokens(F.col("text"))).alias("token")).groupBy("token") \
        .agg(F.count(F.lit(1)).alias("occurrences"))


def comment_min_max_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last comment time and comment count per user."""
    c = comments(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("creation_date").isNotNull())
    return c.groupBy("user_id").agg(F.min("creation_date").alias("first_comment"),
                                    F.max("creation_date").alias("last_comment"),
                                    F.count(F.lit(1)).alias("comments"))


def comment_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour, length) of comments with a time and a text; length in code points."""
    c = comments(spark, tables_dir).where(F.col("creation_date").isNotNull() & F.col("text").isNotNull())
    return c.select(F.hour("creation_date").alias("hour"), F.length("text").alias("length"))


def comment_length_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and mean text length per hour of day."""
    return comment_lengths(spark, tables_dir).groupBy("hour").agg(
        F.count(F.lit(1)).alias("comments"), F.avg(F.col("length").cast("double")).alias("avg_length"))


def comment_length_median_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and sample standard deviation of comment length per hour."""
    return median_stddev(comment_lengths(spark, tables_dir), "hour", "length")


def comment_length_histogram_stats(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The median/deviation statistics derived from a stored (hour, length, frequency) histogram."""
    hist = histogram(comment_lengths(spark, tables_dir), "hour", "length")
    out = output_or_scratch(spark, output, "length_histogram")
    hist.write.mode("overwrite").parquet(out)
    return histogram_median_stddev(spark.read.parquet(out), "hour", "length")


def comment_length_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile lengths per hour (rank error about 1/accuracy)."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return comment_lengths(spark, tables_dir).groupBy("hour").agg(
        F.count(F.lit(1)).alias("comments"), q.alias("_q")).select(
        "hour", "comments", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null ids of users who wrote comments."""
    return comments(spark, tables_dir).where(F.col("user_id").isNotNull()).select("user_id").distinct()


def average_reputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean non-null reputation over all user rows."""
    return users(spark, tables_dir).agg(F.avg(F.col("reputation").cast("double")).alias("average_reputation"))


def top_reputation(spark: SparkSession, tables_dir: str, k: int = 10, distinct_scores: bool = False) -> DataFrame:
    """The ``k`` highest reputations, ties by id then file and line; optionally one row per value."""
    u = users(spark, tables_dir).where(F.col("reputation").isNotNull())
    order = [F.col("reputation").desc(), F.col("id").asc(), F.col("file_name").asc(), F.col("line_no").asc()]
    if distinct_scores:
        u = u.groupBy("reputation").agg(F.min(F.struct("id", "file_name", "line_no", "display_name")).alias("_r")) \
            .select("reputation", "_r.*")
    return top_k(u, order, k).select("rank", "id", "reputation", "display_name")


def top_commenters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most comments; ties to the smaller id."""
    per_user = comments(spark, tables_dir).where(F.col("user_id").isNotNull()).groupBy("user_id") \
        .agg(F.count(F.lit(1)).alias("comments"))
    return top_k(per_user, [F.col("comments").desc(), F.col("user_id").asc()], k) \
        .select("rank", "user_id", "comments")


def bloom_filter_build(spark: SparkSession, tables_dir: str, n: int | None = None, p: float = 0.01,
                       output: str | None = None) -> DataFrame:
    """Build and store a Bloom filter of the word list; return its size."""
    words = read_table(spark, tables_dir, "word_list")
    if n is None:
        n = words.select("word").distinct().count()
    out = output_or_scratch(spark, output, "word_bloom")
    bloom = build_bloom(words, "word", n, p, out)
    return spark.read.parquet(f"{bloom.path}/meta")


def bloom_filter_job(spark: SparkSession, word_list_path: str, n: int, p: float, filter_path: str) -> BloomFilter:
    """Entry point: word list location, expected members ``n``, false-positive rate ``p`` and filter location."""
    return build_bloom(spark.read.parquet(word_list_path), "word", n, p, filter_path)


def word_list_bloom(spark: SparkSession, tables_dir: str, p: float, path: str | None) -> BloomFilter:
    if path:
        return load_bloom(spark, path)
    out = output_or_scratch(spark, None, "word_bloom")
    words = read_table(spark, tables_dir, "word_list")
    return build_bloom(words, "word", words.select("word").distinct().count(), p, out)


def bloom_comment_filter(spark: SparkSession, tables_dir: str, p: float = 0.01,
                         bloom_path: str | None = None) -> DataFrame:
    """Comments with a token that may be a listed word, probing the stored filter only."""
    bloom = word_list_bloom(spark, tables_dir, p, bloom_path)
    c = comments(spark, tables_dir).where(F.col("text").isNotNull()).select("file_name", "line_no", "text")
    hits = rows_with_member_token(spark, c, whitespace_tokens(F.col("text")), bloom)
    return hits.select("file_name", "line_no")


GENERATED_START = "2010-01-01 00:00:00"
GENERATED_SPAN_MS = 457_488_000_000  # 2010-01-01 00:00:00.000 to 2024-06-30 23:59:59.999 UTC, in milliseconds
MAX_WORDS_PER_COMMENT = 30
MAX_BROADCAST_WORDS = 5_000_000


def _draw(seed: int, row: Column, field: str, bound: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row), F.lit(bound))


def random_comments(spark: SparkSession, words: DataFrame, tasks: int, rows_per_task: int, seed: int) -> DataFrame:
    """``tasks * rows_per_task`` synthetic comments, generated in ``tasks`` partitions.

    Every value is a hash of (seed, field, row number), so the same parameters
    give the same rows on any cluster. Words are drawn from the word list rows
    with equal chance. A word list of proven small size is inlined as one
    sorted array (a scalar subquery); a larger one is numbered and joined.
    """
    n_words = words.count()
    if n_words == 0:
        raise ValueError("the word list is empty")
    rows = spark.range(0, tasks * rows_per_task, numPartitions=tasks)
    r = F.col("id")
    n = (_draw(seed, r, "words", MAX_WORDS_PER_COMMENT) + 1).cast("int")

    def pick(i: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit("word"), r, i), F.lit(n_words))

    if n_words <= MAX_BROADCAST_WORDS:
        vocab = words.select(F.sort_array(F.collect_list("word")).alias("w")).scalar()
        staged = rows.withColumn("_vocab", vocab)
        text = F.array_join(F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(
            F.element_at(F.col("_vocab"), (pick(i) + 1).cast("int")), F.lit(" "))), "")
        texts = staged.select("id", text.alias("text"))
    else:
        indexed = dense_index(words.select("word"), [F.col("word")], "word_idx")
        slots = rows.select("id", F.posexplode(F.sequence(F.lit(1), n)).alias("pos", "i")) \
            .select("id", "pos", pick(F.col("i")).alias("word_idx"))
        picked = slots.join(indexed, "word_idx").groupBy("id").agg(
            F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("_w"))
        texts = picked.select("id", F.array_join(F.transform("_w", lambda x: F.concat(x["word"], F.lit(" "))), "")
                              .alias("text")).repartitionByRange(tasks, "id")
    start = F.lit(GENERATED_START).cast("timestamp_ntz")
    return texts.select(
        _draw(seed, r, "id", 10 ** 9).alias("id"),
        _draw(seed, r, "post_id", 10 ** 8).alias("post_id"),
        _draw(seed, r, "user_id", 10 ** 6).alias("user_id"),
        _draw(seed, r, "score", 15000).cast("int").alias("score"),
        F.timestamp_add("MILLISECOND", _draw(seed, r, "date", GENERATED_SPAN_MS), start).alias("creation_date"),
        F.col("text"),
    )


def generated_xml() -> Column:
    return element("row", [("Id", F.col("id")), ("PostId", F.col("post_id")), ("Score", F.col("score")),
                           ("Text", F.col("text")),
                           ("CreationDate", iso_text(F.col("creation_date"))),
                           ("UserId", F.col("user_id"))])


def generate_random_comments(spark: SparkSession, tables_dir: str, tasks: int = 4, rows_per_task: int = 2500,
                             seed: int = 7, output: str | None = None) -> DataFrame:
    """Generate synthetic comments from the word list; write one XML file per task."""
    gen = random_comments(spark, read_table(spark, tables_dir, "word_list"), tasks, rows_per_task, seed)
    out = output_or_scratch(spark, output, "generated_comments.xml")
    gen.select(generated_xml().alias("value")).write.mode("overwrite").text(out)
    return gen
