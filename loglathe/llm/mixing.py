"""Mix documents of several sources in given proportions, by whole blocks of words.

The documents of a source are laid end to end in shards and cut into blocks of equally many words. The blocks of the
mix go to the sources, and those of a source to its shards, to the highest quotients votes / (2 k + 1) for the
k-th block. A shard then repeats all its blocks as often as its quota allows and takes the remainder from blocks chosen
by a seeded hash. Quotas count in the source's own blocks, of which the last one of a shard may be short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 64
SHARD_BLOCKS = 1 << 13


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``: shares of the sum of all sizes by weight.

    No target exceeds ``max_repeats`` times the source's size; what a source cannot use goes to the others by
    weight. There is one row per source of the recipe.
    """
    most = F.col("source_size") * max_repeats
    order = Window.partitionBy().orderBy(most / F.col("weight"), "weight", "source_size")
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(most).over(full), F.lit(0))) / open_weight
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
            .withColumn("target", F.least(most.cast("double"), F.col("weight") * F.col("level"))).drop("level"))


def highest_quotients(parties: DataFrame, group: list[str], votes: str, seats: str, name: str) -> DataFrame:
    """Deal the ``seats`` of each group to its parties by the highest quotients votes / (2 k + 1), as column ``name``.

    ``parties`` has ``party`` to break ties. Most seats follow from a divisor that surely is high enough; only
    about two quotients per party are compared one by one.
    """
    whole = Window.partitionBy(*group)
    count, total = F.count("*").over(whole), F.sum(votes).over(whole)

    def sure(margin: Column) -> Column:
        share = F.greatest(F.col(seats) + margin, F.lit(0)) / F.when(total > 0, total)
        return F.coalesce(F.floor(F.col(votes) * share + 0.5), F.lit(0))

    known = parties.withColumn("sure", sure(-count / 2 - 1)).withColumn("hopes", sure(count / 2 + 1) - F.col("sure"))
    known = known.withColumn("open", F.col(seats) - F.sum("sure").over(whole))
    hoped = known.withColumn("more", F.explode_outer(F.when(
        F.col("hopes") > 0, F.sequence(F.col("sure"), F.col("sure") + F.col("hopes") - 1))))
    best = Window.partitionBy(*group).orderBy(F.desc(F.col(votes) / (2 * F.col("more") + 1)), "party", "more")
    won = (F.col("more").isNotNull() & (F.row_number().over(best) <= F.col("open"))).cast("long")
    return hoped.withColumn("more", won).groupBy(*parties.columns).agg((F.first("sure") + F.sum("more")).alias(name))


def mixed(sized: DataFrame, weights: DataFrame, max_repeats: int = 3, block: int = BLOCK, seed: int = 2024) -> DataFrame:
    """How many words a mix takes of every document.

    ``sized`` has ``doc_id``, ``source`` and ``size`` in words; ``weights`` has one row per ``source``, null included,
    with its ``weight`` above 0. The result has those three columns and ``source_size``, ``target`` (words the mix wants
    of the source) and ``taken`` (words it takes of the document, repeats counted). The mix is as large as all documents
    together. A source misses its target by about one ``block`` a shard at most, and no document gives more
    than ``max_repeats`` times its size. Equal runs give equal results. Documents without words give none; rows
    repeated under one ``doc_id`` are separate documents. Sources missing from ``weights`` are left out, and an empty
    table gives an empty result.
    """
    docs = sized.select("doc_id", "source", "size")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    recipe = sizes.join(weights.alias("w"), F.expr("s.source <=> w.source")).select("s.*", "w.weight")
    shards = F.greatest(F.ceil(F.col("t.source_size") / (block * SHARD_BLOCKS)), F.lit(1))
    placed = docs.alias("d").join(source_targets(recipe, max_repeats).alias("t"), F.expr("d.source <=> t.source")).select(
        "d.*", "t.source_size", "t.target", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), shards).alias("shard"))

    parties = (placed.groupBy("source", "source_size", "target", "shard").agg(F.ceil(F.sum("size") / block).alias("own"))
               .where("own > 0").withColumn("party", F.col("shard")))
    sources = parties.groupBy("source", "source_size", "target").agg(F.sum("own").alias("own")).select(
        "source", F.col("source").alias("party"), (F.col("target") * F.col("own") / F.col("source_size")).alias("wanted"))
    sources = sources.withColumn("seats", F.round(F.sum("wanted").over(Window.partitionBy())).cast("long"))
    won = highest_quotients(sources, ["seats"], "wanted", "seats", "blocks").alias("w")
    parties = parties.alias("p").join(won, F.expr("p.source <=> w.source")).select(
        "p.source", "p.shard", "p.party", "p.own", "w.blocks")
    quotas = highest_quotients(parties, ["source", "blocks"], "own", "blocks", "quota").withColumn(
        "quota", F.least(F.col("quota"), F.col("own") * max_repeats))

    def draw(number: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.col("source"), F.col("shard"), number)

    extra = (F.col("quota") % F.col("own")).cast("int")
    last = F.get(F.array_sort(F.transform(F.sequence(F.lit(0).cast("long"), F.col("own") - 1), draw)), extra - 1)
    quotas = quotas.select("source", "shard", F.floor(F.col("quota") / F.col("own")).alias("rounds"),
                           F.when(extra > 0, last).alias("last_draw"))

    line = Window.partitionBy("source", "shard").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    lined = placed.withColumn("stop", F.sum("size").over(line)).withColumn("start", F.col("stop") - F.col("size"))
    lined = lined.alias("d").join(quotas.alias("q"), F.expr("d.source <=> q.source and d.shard = q.shard"), "left")
    lined = lined.select("d.*", "q.rounds", "q.last_draw")

    def part(number: Column) -> Column:
        inside = F.least(F.col("stop"), (number + 1) * block) - F.greatest(F.col("start"), number * block)
        return F.when(draw(number) <= F.col("last_draw"), inside).otherwise(0)

    touched = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("stop") - 1) / block))
    drawn = F.aggregate(F.transform(touched, part), F.lit(0).cast("long"), lambda total, words: total + words)
    taken = F.when((F.col("size") > 0), F.col("rounds") * F.col("size") + F.when(
        F.col("last_draw").isNotNull(), drawn).otherwise(0)).otherwise(0)
    return lined.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
