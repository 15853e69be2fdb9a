"""Row filters: full-match grep, equality lookup, seeded Bernoulli sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglathe.functions.text import full_match

_TWO_53 = float(1 << 53)


def grep(df: DataFrame, col: str, regex: str) -> DataFrame:
    """Rows whose ``col`` the regex matches in full; duplicates kept."""
    return df.where(full_match(F.col(col), regex))


def uniform(seed: int, *identity: Column) -> Column:
    """A pseudo-random number in [0, 1) fixed by the seed and the row's identity columns."""
    h = F.xxhash64(F.lit(seed), *identity)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def sample_percent(df: DataFrame, percent: float, seed: int, identity: list[str]) -> DataFrame:
    """Keep each row independently with probability ``percent / 100``.

    The draw hashes the seed with the row's identity columns, so the same
    seed and input give the same sample however the input is partitioned.
    """
    q = float(percent) / 100.0
    return df.where(uniform(seed, *[F.col(c) for c in identity]) < F.lit(q))
