"""Bag and set unions of feeds and audiences, and whole-row de-duplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_sources(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; every input must have the same column names."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_audiences(dfs: Sequence[DataFrame]) -> DataFrame:
    """Set union: every distinct row of any input once."""
    return union_sources(dfs).distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed (NULLs compare equal)."""
    return df.distinct()
