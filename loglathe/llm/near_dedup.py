"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on full shingle sets.

A document is the set of its distinct shingles of five lower-cased words. MinHash samples of the
set fill the bands of a locality-sensitive index; the same samples fold into an odd sketch, a small
bitmap holding the parity of the samples that hit each bit. The bits in which two sketches differ
estimate high similarities closely, which leaves few false candidates of the bands. Candidates
only group documents; links are then decided on the full sets.

Groups come from comparing every set of a band bucket with one other. Where a bucket then still holds several
groups, all sketches of different groups in it are compared, and groups with near sketches are joined.

Within a group, only sets that share one of their rarest shingles and are not connected yet are compared. A group too
large for one task is first compared with two of its members in parallel; by the triangle inequality of the Jaccard
distance a member stays only while it may still link to one that is not connected yet. If what stays is still too
large, its rarest shingles are joined across tasks, and longer sketches choose the pairs to confirm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.llm.components import connected_components
from loglathe.llm.tables import stored, text_slices
from loglathe.llm.words import hashed_words, mixed, run_hashes

SHINGLE = 5
BANDS, ROWS = 30, 5
FIRST_BANDS = 4
SAMPLES = BANDS * ROWS
SKETCH_WORDS = 8
#: How far the sketch estimate of a linked pair may fall below the threshold: four standard errors.
SLACK = 0.16
#: Shingles of a group that one task compares; larger groups are compared in parallel.
GROUP_SHINGLES = 1 << 20
#: Members with which a large group is compared before its rarest shingles are joined.
PIVOTS = 2
#: Sets of a bucket whose sketches one task compares; a larger bucket makes one group.
BUCKET_SETS = 1 << 14
#: Longer sketches for large groups, and their four standard errors.
FINE_SAMPLES, FINE_WORDS, FINE_SLACK = 1024, 16, 0.08
#: Members that tell which shingles are common in a large group, and how many of those are put in order.
TELLING_MEMBERS, COMMON_SHINGLES = 16, 1 << 16
SLICE_BYTES = 8 << 20

SKETCHES = "doc_id long, text_id long, n_shingles long, set_id long, bands array<long>, sketch array<long>"


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; fewer than five words make one shingle."""
    words = hashed_words(column, fold_case=True)
    hashes, at = run_hashes(words, SHINGLE)
    bounds = np.searchsorted(at, words.first)
    sets = []
    for row, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if begin < end:
            sets.append(np.unique(hashes[begin:end]))
        else:
            own = words.hashes[words.first[row]:words.first[row + 1]]
            sets.append(np.array([hash_of(own)], np.uint64) if len(own) else own)
    return sets


def hash_of(values: np.ndarray) -> np.uint64:
    """One hash of a sequence of hashes."""
    places = np.arange(1, len(values) + 1, dtype=np.uint64)
    return mixed(np.sum(mixed(values + mixed(places)), keepdims=True) + np.uint64(len(values)))[0]


@lru_cache(maxsize=2)
def _permutations(samples: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.random.default_rng(11).integers(0, 1 << 64, (2, samples), np.uint64) | np.uint64(1))


def minhashes(values: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """The least value of a set under each of the random permutations."""
    flips, factors = _permutations(samples)
    least = np.full(samples, np.iinfo(np.uint64).max)
    for begin in range(0, len(values), 512):
        part = (values[begin:begin + 512, None] ^ flips) * factors
        np.minimum(least, part.min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray, size: int = SKETCH_WORDS) -> np.ndarray:
    """Parity of the (permutation, sample) pairs that hash to each bit of ``size`` 64-bit words."""
    bits = mixed(samples + np.arange(len(samples), dtype=np.uint64)) % np.uint64(64 * size)
    odd = np.bincount(bits.astype(np.int64), minlength=64 * size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set identity, band hashes and odd sketch of every document (doc_id, text, text_id)."""
    band = np.arange(BANDS, dtype=np.uint64)
    for rows in text_slices(batches, 1, SLICE_BYTES):
        out = []
        for values in shingle_sets(rows.column(1)):
            if not len(values):
                out.append((0, None, None, None))
                continue
            samples = minhashes(values)
            parts = mixed(samples.reshape(BANDS, ROWS) + np.arange(ROWS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
            out.append((len(values), int(hash_of(values).view(np.int64)), mixed(parts + band).view(np.int64),
                        odd_sketch(samples)))
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), rows.column(2), *(pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True))],
            ["doc_id", "text_id", "n_shingles", "set_id", "bands", "sketch"])


def estimated_similarity(one: str, other: str) -> Column:
    """Jaccard similarity from the bits in which two odd sketches differ."""
    size = 64.0 * SKETCH_WORDS
    differing = sum((F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return 1 + F.log(F.greatest(1 - 2 * differing / size, F.lit(1e-9))) * size / (4.0 * SAMPLES)


def candidate_groups(sketches: DataFrame, threshold: float, most: int = BUCKET_SETS) -> DataFrame:
    """(node, component) of the shingle sets that may link, joined through bands and sketches.

    In every bucket of a band all sets are compared with its first. A few bands connect most members of large groups;
    all bands then only bring up pairs that are not connected yet. Last, groups with near sketches in one bucket
    are joined.
    """
    known = sketches.where("set_id is not null")
    sketch = known.select("set_id", "sketch").dropDuplicates(["set_id"])
    placed, links, groups = known.withColumn("label", F.col("set_id")), None, None
    for bands in (FIRST_BANDS, BANDS):
        if groups is not None:
            placed = known.join(groups, F.col("set_id") == F.col("node"), "left").withColumn(
                "label", F.coalesce("component", "set_id"))
        buckets = placed.select(F.explode(F.slice("bands", 1, bands)).alias("band"), "label", "set_id")
        shared = (buckets.groupBy("band").agg(F.min(F.struct("label", "set_id")).alias("first"), F.max("label").alias("top"))
                  .where("first.label < top").select("band", F.col("first.label").alias("least"), F.col("first.set_id").alias("b")))
        pairs = (buckets.join(shared, (buckets.band == shared.band) & (F.col("label") != F.col("least")))
                 .select(F.col("set_id").alias("a"), "b").distinct())
        near = stored(pairs.join(sketch.toDF("a", "one"), "a").join(sketch.toDF("b", "other"), "b")
                      .where(estimated_similarity("one", "other") >= threshold - SLACK).select("a", "b"), "near")
        links = near if links is None else links.union(near)
        groups = connected_components(links)
    return connected_components(links.union(links_between_groups(sketches, groups, threshold, most)))


def most_differing_bits(similarity: float, samples: int = SAMPLES, size: int = SKETCH_WORDS) -> int:
    """The most bits in which two odd sketches differ whose estimated similarity reaches ``similarity``."""
    return int(32 * size * (1 - np.exp((similarity - 1) * samples / (16 * size))))


def mixed_buckets(rows: DataFrame) -> DataFrame:
    """Every ``bucket`` of the rows (bucket, set_id, label) that holds several labels, with its number of ``sets``.

    Of buckets with the same sets, one is given.
    """
    return (rows.groupBy("bucket").agg(F.count("*").alias("sets"), F.min("label").alias("low"), F.max("label").alias("high"),
                                       F.bit_xor(F.xxhash64("set_id")).alias("members"))
            .where("low < high").groupBy("sets", "members").agg(F.min_by(F.struct("bucket", "low"), "bucket").alias("one"))
            .select("one.*", "sets"))


def links_between_groups(sketches: DataFrame, groups: DataFrame, threshold: float, most: int = BUCKET_SETS) -> DataFrame:
    """Links (a, b) that join all groups whose members share a band and have near sketches.

    A bucket gives fewer links than it holds groups. In one of more than ``most`` sets all groups are joined without
    comparing sketches: a group only says which sets are to be compared in full, so no link is lost.
    """
    limit = most_differing_bits(threshold - SLACK)

    def near(rows: pd.DataFrame) -> pd.DataFrame:
        labels, bits, found = rows.label.to_numpy(copy=True), np.stack(rows.sketch).view(np.uint64), []
        for one in range(len(labels) - 1):
            apart = one + 1 + np.flatnonzero(labels[one + 1:] != labels[one])
            differing = np.bitwise_count(bits[apart] ^ bits[one]).sum(axis=1, dtype=np.int64)
            for other in np.unique(labels[apart[differing <= limit]]):
                found.append((labels[one], other))
                labels[labels == other] = labels[one]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    known = stored(sketches.where("set_id is not null").select("set_id", "bands", "sketch").dropDuplicates(["set_id"])
                   .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                   .select("set_id", F.coalesce("component", "set_id").alias("label"), "bands", "sketch"), "known")
    rows = known.select("set_id", "label", F.explode("bands").alias("bucket"))
    # The two sets of a bucket of two were compared when the groups were made.
    buckets = stored(mixed_buckets(rows).where("sets > 2"), "buckets")
    compared = (rows.join(buckets.where(F.col("sets") <= most).select("bucket"), "bucket")
                .join(known.select("set_id", "sketch"), "set_id").groupBy("bucket").applyInPandas(near, "a long, b long"))
    crowded = rows.join(buckets.where(F.col("sets") > most).select("bucket", "low"), "bucket").select("label", "low")
    return compared.union(crowded).distinct()


def full_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """(component, set_id, n, shingles) of ``members`` (member, component, set_id), read from their texts."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 2, SLICE_BYTES):
            values = shingle_sets(rows.column(2))
            own = [bool(len(v)) and int(hash_of(v).view(np.int64)) == i
                   for v, i in zip(values, rows.column(1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([len(v) for v in values], pa.int64()),
                 pa.array([v.tobytes() for v in values], pa.binary())],
                ["component", "set_id", "n", "shingles"]).filter(pa.array(own, pa.bool_()))

    wanted = docs.join(members, F.col("doc_id").eqNullSafe(F.col("member.doc_id")) & (F.col("text_id") == F.col("member.text_id")))
    return wanted.select("component", "set_id", "text").mapInArrow(
        sets, "component long, set_id long, n long, shingles binary").dropDuplicates(["set_id"])


def similarity(one: np.ndarray, other: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    if not len(other):
        return 0, len(one)
    at = np.minimum(np.searchsorted(other, one), len(other) - 1)
    common = int(np.count_nonzero(other[at] == one))
    return common, len(one) + len(other) - common


def overlaps(one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """``similarity`` of stored sets, row by row."""
    sizes = [similarity(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(one, other, strict=True)]
    return pd.DataFrame(sizes, columns=["common", "total"])


def confirmed_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets link."""
    one, other = (sets.select(F.col("set_id").alias(end), F.col("shingles").alias(f"set_{end}")) for end in "ab")
    size = F.pandas_udf(overlaps, "common long, total long")("set_a", "set_b")
    return pairs.join(one, "a").join(other, "b").withColumn("size", size).where(
        100 * F.col("size.common") >= percent * F.col("size.total")).select("a", "b")


def rarest_shingles(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """So many of every set's rarest shingles within the group that two sets that link share one of them."""
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ranks = np.split(rank[place], np.cumsum([len(values) for values in sets])[:-1])
    return [np.sort(own)[:len(own) - -(-percent * len(own) // 100) + 1] for own in ranks]


def links_within(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all members of a group whose similarity reaches ``percent``, fewer than it has members.

    Only members that share a rare shingle and are not connected yet are compared.
    """
    rare = rarest_shingles(sets, percent)
    shingle, holder = np.concatenate(rare), np.repeat(np.arange(len(sets)), [len(own) for own in rare])
    holder = holder[np.argsort(shingle, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    part, links = np.arange(len(sets)), []
    for one, own in enumerate(rare):
        others = np.concatenate([holder[starts[i]:starts[i + 1]] for i in own])
        for other in np.unique(others[(others < one) & (part[others] != part[one])]):
            if part[other] != part[one]:
                common, union = similarity(sets[one], sets[other])
                if 100 * common >= percent * union:
                    links.append((ids[one], ids[other]))
                    part[part == part[one]] = part[other]
    return links


def common_shingles(sets: DataFrame) -> DataFrame:
    """(component, common): the shingles that several of a few members of each group hold, rarest first."""

    def common(rows: pd.DataFrame) -> pd.DataFrame:
        values, counts = np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in rows.shingles]), return_counts=True)
        order = np.argsort(counts, kind="stable")
        order = order[counts[order] > 1][-COMMON_SHINGLES:]
        return pd.DataFrame({"component": rows.component[:1], "common": [values[order].tobytes()]})

    few = sets.groupBy("component", F.pmod(F.xxhash64("set_id"), F.lit(TELLING_MEMBERS))).agg(F.min("set_id").alias("set_id"))
    return sets.join(few.select("set_id"), "set_id").select("component", "shingles").groupBy("component").applyInPandas(
        common, "component long, common binary")


def first_in_order(values: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """So many shingles of a set, those not in ``common`` first, that two sets of its group that link share one."""
    place = np.zeros(len(values), np.int64)
    if len(common):
        order = np.argsort(common)
        at = order[np.minimum(np.searchsorted(common, values, sorter=order), len(common) - 1)]
        place = np.where(common[at] == values, at + 1, 0)
    return values[np.argsort(place, kind="stable")][:len(values) - -(-percent * len(values) // 100) + 1]


def links_across_tasks(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the same sets as all links of their groups, for groups of any size.

    Sets that share one of their rarest shingles meet in a bucket, where longer sketches tell which pairs to confirm:
    first each set's pair with the bucket's first set, then its closest one, then all that are still not connected.
    """
    limit = most_differing_bits(percent / 100 - FINE_SLACK, FINE_SAMPLES, FINE_WORDS)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = [np.frombuffer(x, np.uint64) for x in rows.shingles]
            yield pd.DataFrame({
                "set_id": rows.set_id, "component": rows.component,
                "sketch": [odd_sketch(minhashes(own, FINE_SAMPLES), FINE_WORDS) for own in values],
                "rare": [first_in_order(own, np.frombuffer(x, np.uint64), percent).view(np.int64)
                         for own, x in zip(values, rows.common, strict=True)]})

    def near(turn: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def pairs(rows: pd.DataFrame) -> pd.DataFrame:
            ids, labels, bits = rows.set_id.to_numpy(), rows.label.to_numpy(), np.stack(rows.sketch).view(np.uint64)
            found = [np.empty((0, 3), np.int64)]
            for one in range(1 if turn == "first" else len(ids)):
                apart = np.flatnonzero(labels != labels[one])
                differing = np.bitwise_count(bits[apart] ^ bits[one]).sum(axis=1, dtype=np.int64)
                apart, differing = apart[differing <= limit], differing[differing <= limit]
                if turn == "closest" and len(apart):
                    best = differing.argmin()
                    found.append(np.array([[ids[one], ids[apart[best]], differing[best]]]))
                elif len(apart):
                    found.append(np.column_stack([ids[apart], np.full(len(apart), ids[one]), differing]))
            return pd.DataFrame(np.concatenate(found), columns=["a", "b", "differing"])
        return pairs

    known = stored(sets.join(common_shingles(sets), "component").select("component", "set_id", "shingles", "common").mapInPandas(
        described, "set_id long, component long, sketch array<long>, rare array<long>"), "described")
    held = known.select("set_id", F.explode("rare").alias("shingle"), "component").select(
        "set_id", F.xxhash64("component", "shingle").alias("bucket"))
    labels, links = known.select("set_id", F.col("set_id").alias("label")), None
    for turn in ("first", "closest", "all"):
        rows = held.join(labels, "set_id")
        pairs = (rows.join(mixed_buckets(rows).select("bucket"), "bucket").join(known.select("set_id", "sketch"), "set_id")
                 .groupBy("bucket").applyInPandas(near(turn), "a long, b long, differing long"))
        if turn == "all":
            pairs = pairs.where("a < b").select("a", "b").distinct()
        else:
            pairs = pairs.groupBy("a").agg(F.min_by("b", F.struct("differing", "b")).alias("b"))
        found = stored(confirmed_pairs(pairs, sets, percent), "confirmed")
        links = found if links is None else links.union(found)
        if turn != "all":
            labels = known.select("set_id").join(connected_components(links), F.col("set_id") == F.col("node"), "left").select(
                "set_id", F.coalesce("component", "set_id").alias("label"))
    return links


def confirmed_links(sets: DataFrame, percent: int, most: int = GROUP_SHINGLES) -> DataFrame:
    """Links (a, b) that connect exactly the sets linked directly or through others of their group.

    Groups with at most ``most`` shingles are settled in one task each. Of the others, all members are compared with
    one in parallel, twice at most; what then remains too large is settled by ``links_across_tasks``.
    """

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("set_id")
        values = [np.frombuffer(x, np.uint64) for x in rows.shingles]
        return pd.DataFrame(links_within(rows.set_id.tolist(), values, percent), columns=["a", "b"], dtype="int64")

    found = None
    for turn in range(PIVOTS + 1):
        sizes = stored(sets.groupBy("component").agg(F.sum("n").alias("volume"), F.min("set_id").alias("pivot")), "sizes")
        small = sets.join(sizes.where(F.col("volume") <= most).select("component"), "component")
        links = small.groupBy("component").applyInPandas(settle, "a long, b long")
        found = links if found is None else found.union(links)
        large = sizes.where(F.col("volume") > most)
        if large.isEmpty():
            return found
        if turn == PIVOTS:
            return found.union(links_across_tasks(sets.join(large.select("component"), "component"), percent))
        pivots = large.join(sets.select(F.col("set_id").alias("pivot"), F.col("shingles").alias("pivot_set")), "pivot")
        compared = stored(
            sets.join(pivots.select("component", "pivot", "pivot_set"), "component").where("set_id <> pivot")
            .withColumn("size", F.pandas_udf(overlaps, "common long, total long")("shingles", "pivot_set"))
            .select("component", "set_id", "n", "shingles", "pivot", (1 - F.expr("size.common / size.total")).alias("far"),
                    (100 * F.col("size.common") >= percent * F.col("size.total")).alias("linked")), "compared")
        found = found.union(compared.where("linked").select("set_id", "pivot"))
        apart = compared.where("not linked").groupBy("component").agg(F.min("far").alias("nearest"))
        sets = compared.join(apart, "component").where(
            ~F.col("linked") | (F.col("far") + (1 - percent / 100 + 1e-9) >= F.col("nearest"))).select(
            "component", "set_id", "n", "shingles")
    return found


def labelled(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, text_id, n_shingles, label) of every row; linked texts share a label, those without words have none."""
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    sketches = stored(source.mapInArrow(sketched, SKETCHES), "sketches")
    groups = candidate_groups(sketches, percent / 100)
    members = sketches.join(groups, F.col("set_id") == F.col("node")).groupBy("set_id", "component").agg(
        F.min(F.struct("doc_id", "text_id")).alias("member"))
    sets = stored(full_sets(source, members), "sets")
    labels = connected_components(confirmed_links(sets, percent))
    return sketches.select("doc_id", "text_id", "n_shingles", "set_id").join(
        labels, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "text_id", "n_shingles", F.coalesce("component", "set_id").alias("label"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` columns ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    Documents link when their shingle sets overlap by at least ``percent`` of their union.
    ``component_id`` is the smallest ``doc_id`` reachable over links, its own included; ``kept`` marks
    the document with that id. Texts that are null or hold no word have no shingles and stay alone. Rows with a
    null ``doc_id`` take part; alone they get a null component and are kept. Rows repeated under one id
    share their fate. An empty table gives an empty result.
    """
    placed = stored(labelled(docs, percent), "placed")
    first = stored(placed.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("first_id")), "first")
    component = F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return placed.join(first, "label", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest ``doc_id``, null ids last.

    Rows are told apart by id and text, so other texts under a null or repeated id do not share a row's fate.
    Texts without words all stay.
    """
    rows = labelled(docs, percent).where("label is not null").groupBy("label", "doc_id", "text_id").agg(
        F.count("*").alias("copies"))
    rows = stored(rows.withColumn("place", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_id")), "rows")
    first = stored(rows.groupBy("label").agg(F.min("place").alias("first")), "first")
    marked = stored(rows.join(first, "label").select(
        F.col("doc_id").alias("marked_id"), F.col("text_id").alias("marked_text"), "copies",
        F.col("place").eqNullSafe(F.col("first")).alias("kept")).where("not kept or copies > 1"), "marked")
    same = F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.xxhash64("text") == F.col("marked_text"))
    left = docs.join(marked.where("not kept"), same, "left_anti")
    repeated = marked.where("kept")
    if repeated.isEmpty():
        return left
    return left.join(repeated, same, "left_anti").union(
        left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
