"""Column helpers shared by the text jobs: word splitting, row keys, local bindings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A word is a run of digits, lower-case ASCII letters and non-ASCII characters;
# all other ASCII characters part words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` under folder `root`."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The words of a whole text in order; none for null.

    Splitting takes time in proportion to the text; extracting every match
    would copy the text once for each word.
    """
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """Tells rows that share an id but not a text apart."""
    return F.xxhash64(text)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and lets Spark plan the
    next joins with the table's true size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_upto(df: DataFrame, rows: int) -> DataFrame:
    """Mark a saved table for broadcast if it holds at most `rows` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= rows else df
