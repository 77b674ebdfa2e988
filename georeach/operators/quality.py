"""Data-quality operators: redelivery removal, address quarantine, lateness,
source-file profiling and range compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ip import ipv4_to_long

MICROS_PER_SECOND = 1_000_000
DAY_SECONDS = 86_400


def dedup_messages(df: DataFrame, key: str = "message_id") -> DataFrame:
    """One row per message: redeliveries are exact copies, so any copy serves.

    Planned as an aggregate on the key with a map-side partial step, so copies
    inside one input split collapse before the shuffle.
    """
    return df.dropDuplicates([key])


def split_invalid_ips(df: DataFrame, ip_col: str = "context_ip") -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) rows by whether a present address parses as IPv4.

    A row is quarantined when its address text is not NULL but is not exactly
    a dotted quad; `reason` is 'ipv6' for text containing ':' and 'malformed'
    otherwise. Private ranges are valid addresses. Kept rows are unchanged.
    """
    bad = F.col(ip_col).isNotNull() & ipv4_to_long(ip_col).isNull()
    reason = F.when(F.col(ip_col).contains(":"), "ipv6").otherwise("malformed")
    return df.where(~bad), df.where(bad).withColumn("reason", reason)


def lag_seconds(sent: str = "timestamp", received: str = "received_at") -> Column:
    """Whole seconds from `sent` to `received`, rounded down (negative when early)."""
    micros = F.timestamp_diff("MICROSECOND", F.col(sent), F.col(received))
    return F.floor(micros / F.lit(MICROS_PER_SECOND)).cast("long")


def lateness_by_day(events: DataFrame, sent: str = "timestamp", received: str = "received_at") -> DataFrame:
    """Per event day: messages, those over one and seven days late, and the largest lag."""
    micros = F.timestamp_diff("MICROSECOND", F.col(sent), F.col(received))
    one_day = DAY_SECONDS * MICROS_PER_SECOND
    return events.groupBy(F.to_date(sent).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(micros > one_day).alias("late_1d"),
        F.count_if(micros > 7 * one_day).alias("late_7d"),
        F.max(lag_seconds(sent, received)).alias("max_lag_seconds"),
    )


# Formats in the national ZIP list that break lookups, as (problem, test).
def _untrimmed(c: str) -> Column:
    return F.col(c).rlike(r"\A\s|\s\z")


ZIP_SOURCE_CHECKS = (
    ("short_zipcode", lambda: F.col("Zipcode").rlike(r"\A[0-9]{1,4}\z")),
    ("plus4_zipcode", lambda: F.col("Zipcode").rlike(r"\A[0-9]{5}-[0-9]{4}\z")),
    ("zipcode_whitespace", lambda: _untrimmed("Zipcode")),
    ("city_not_upper", lambda: F.col("City") != F.upper("City")),
    ("city_whitespace", lambda: _untrimmed("City")),
    ("state_not_upper", lambda: F.col("State") != F.upper("State")),
)


def zip_source_problems(zips: DataFrame) -> DataFrame:
    """Rows of the ZIP list showing each format problem, all problems listed.

    Row checks are one pass of `count_if`; repeated lines are the rows beyond
    the first of each group of identical rows (NULLs equal), from an
    aggregate over the whole row.
    """
    names = [name for name, _ in ZIP_SOURCE_CHECKS]
    checks = zips.agg(*[F.count_if(F.coalesce(test(), F.lit(False))).alias(name) for name, test in ZIP_SOURCE_CHECKS])
    stacked = F.stack(F.lit(len(names)), *[x for n in names for x in (F.lit(n), F.col(n).cast("long"))])
    repeats = zips.groupBy(*zips.columns).agg(F.count(F.lit(1)).alias("n")).agg(
        F.lit("repeated_line").alias("problem"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("rows")
    )
    return checks.select(stacked.alias("problem", "rows")).unionByName(repeats)


def _merge_sorted_ranges(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(start), F.col(end))
    reach = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col(start) > reach + 1), 1).otherwise(0)
    run = F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = df.withColumn("_opens", opens).withColumn("_run", run)
    return marked.groupBy(*keys, "_run").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_run")


def merge_ranges(df: DataFrame, keys: Sequence[str], start: str, end: str, chunk_shift: int = 20) -> DataFrame:
    """Maximal runs of consecutive integers covered by the inclusive ranges of each key.

    Overlapping or adjacent ranges (end + 1 == next start) merge. The merge is
    done twice: first per key and `start >> chunk_shift` chunk, so a key with
    millions of ranges is spread over many tasks, then per key over the far
    fewer runs the first pass leaves. Union of ranges is associative, so the
    second pass gives the same runs as one pass over everything.
    """
    chunked = df.select(*keys, start, end).withColumn("_chunk", F.shiftright(F.col(start), chunk_shift))
    runs = _merge_sorted_ranges(chunked, [*keys, "_chunk"], start, end).drop("_chunk")
    return _merge_sorted_ranges(runs, list(keys), start, end)
