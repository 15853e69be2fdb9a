"""Equi-joins in five modes, a size-checked broadcast join, and co-bucketed tables.

Outer modes and ``anti`` (the unmatched rows of both sides) are built from
an inner join plus anti joins against the distinct keys of the other side.
Adaptive execution splits a hot key on either side of an inner join, and
the distinct key side of an anti join holds one row per key. A plain outer
sort-merge join cannot split a hot key on its non-preserved side (or on
either side of a full join), which would put every row of that key into
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglathe.session import checkpoint_root

JOIN_MODES = ("inner", "left", "right", "full", "anti")


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()


def _unmatched(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    return df.join(_keys(other, other_key), F.col(key) == F.col("_k"), "left_anti")


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str,
              left_cols: list[str], right_cols: list[str], materialize: bool = True) -> DataFrame:
    """Join on ``left_key == right_key`` (nulls never match) and keep the listed columns.

    ``how`` is ``inner``, ``left``, ``right``, ``full`` or ``anti``; ``anti``
    returns the unmatched rows of both sides, each with the other side's
    columns null. Repeated keys multiply. The non-inner modes use each side
    more than once; with ``materialize`` the key and kept columns of both
    sides are checkpointed first (eagerly, to the shared checkpoint folder),
    so the inputs are read and parsed once.
    """
    if how not in JOIN_MODES:
        raise ValueError(f"join mode must be one of {JOIN_MODES}, not {how!r}")
    if how != "inner" and materialize:
        checkpoint_root(left.sparkSession)
        left = left.select(*dict.fromkeys([left_key] + left_cols)).checkpoint()
        right = right.select(*dict.fromkeys([right_key] + right_cols)).checkpoint()
    out_cols = [F.col(c) for c in left_cols] + [F.col(c) for c in right_cols]
    null_left = [F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols]
    null_right = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    l_only = _unmatched(left, left_key, right, right_key).select(*[F.col(c) for c in left_cols], *null_right)
    r_only = _unmatched(right, right_key, left, left_key).select(*null_left, *[F.col(c) for c in right_cols])
    if how == "anti":
        return l_only.unionByName(r_only)
    inner = left.join(right, F.col(left_key) == F.col(right_key), "inner").select(*out_cols)
    if how == "inner":
        return inner
    if how == "left":
        return inner.unionByName(l_only)
    if how == "right":
        return inner.unionByName(r_only)
    return inner.unionByName(l_only).unionByName(r_only)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops counting past the limit."""
    return df.limit(limit + 1).count() <= limit


def size_checked_broadcast(dim: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``dim`` for broadcast only when its row count is proven small.

    Beyond ``max_rows`` the join is left to the planner (a sort-merge join,
    with adaptive skew handling).
    """
    return F.broadcast(dim) if row_count_at_most(dim, max_rows) else dim


def bucketed_table(df: DataFrame, key: str, buckets: int, name: str, path: str) -> str:
    """Store ``df`` as an external table bucketed and sorted on ``key``.

    Two tables bucketed on the same key type with the same bucket count place
    equal keys in the same bucket number, so joining them on that key needs no
    exchange. One task writes each bucket, so a bucket is sorted as a whole.
    """
    df.repartition(buckets, key).write.mode("overwrite").format("parquet").option("path", path) \
        .bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return name


def bucket_of_file() -> F.Column:
    """The bucket number encoded in a bucketed table's data file name."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})(?:\.c\d+)?\.", 1).cast("int")
