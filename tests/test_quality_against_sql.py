"""Data-quality and audit jobs against independent DuckDB statements, on the
generated tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest


def test_merge_ranges_splits_hot_key_consistently(spark):
    from georeach.operators.quality import merge_ranges

    # A single key with adjacent, overlapping and separate ranges across chunk borders.
    rows = [("k", 0, 9), ("k", 10, 19), ("k", 15, 30), ("k", 40, 50), ("k", (1 << 20) - 5, (1 << 20) + 5),
            ("k", (1 << 20) + 6, (1 << 20) + 10), ("j", 5, 5), ("j", 7, 8)]
    df = spark.createDataFrame(rows, "key string, s long, e long")
    got = sorted(tuple(r) for r in merge_ranges(df, ["key"], "s", "e", chunk_shift=4).collect())
    assert got == [("j", 5, 5), ("j", 7, 8), ("k", 0, 30), ("k", 40, 50), ("k", (1 << 20) - 5, (1 << 20) + 10)]
