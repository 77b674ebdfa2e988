"""Helpers for tests over small tables that each test builds."""

from __future__ import annotations

import re

import pytest

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_words(text):
    """The words of a text, found word by word."""
    return WORD.findall((text or "").translate(UPPER))


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


@pytest.fixture
def tables(spark, tmp_path):
    """Writes named tables into one folder and returns its path."""

    def write(**frames):
        for name, (rows, schema) in frames.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


@pytest.fixture
def documents(tables):
    """A folder with a documents table of these (doc_id, text) rows; more tables may be given."""

    def write(rows, **more):
        full = [(i, t, "en", "web", len(t) if t is not None else None) for i, t in rows]
        return tables(documents=(full, DOCUMENTS), **more)

    return write
