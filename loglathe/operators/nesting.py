"""Nesting child rows under parents as sorted arrays of structs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def children_by_parent(children: DataFrame, parent_key: str, fields: list[str], out: str) -> DataFrame:
    """One row per non-null parent key with its children as a sorted array.

    ``collect_list`` aggregates partially on the map side; arrays are sorted
    on every field (nulls first) so the result never depends on input order.
    """
    return children.where(F.col(parent_key).isNotNull()).groupBy(F.col(parent_key).alias("_parent")).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias(out))


def attach(parents: DataFrame, key: str, nested: DataFrame, out: str, element_type: str) -> DataFrame:
    """Left-join nested arrays onto parents; parents without children get an empty array."""
    joined = parents.join(nested, F.col(key) == F.col("_parent"), "left").drop("_parent")
    return joined.withColumn(out, F.coalesce(F.col(out), F.array().cast(f"array<{element_type}>")))
