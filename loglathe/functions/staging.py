"""Evaluate an expensive expression once per row.

Catalyst pushes filters below projections by substituting the projected
expression into the filter, so a parser used by both a filter and later
columns runs several times per row. Passing its result through
``explode(array(expr))`` yields exactly one row per input row, and no filter
on the generated column is pushed below the generator, so the parser runs
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_evaluated_once(df: DataFrame, expr: Column, name: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``name`` holding ``expr``, computed once per row."""
    return df.select(*keep, F.explode(F.array(expr)).alias(name))
