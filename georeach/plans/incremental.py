"""Daily incremental maintenance: the per-user tables grow by the days that are new.

A batch is one day of input. A run compares each day's number of rows and a sum of
their hashes with what the table was made from, and works out only the days
that are new or have changed, all of them in one pass over the feed. A day
that has gained late rows replaces its old batch; a rerun on unchanged input
writes nothing.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, purchases
from ..session import work_dir
from ..sources.batches import BATCH, CONTENT, stored_batches, write_batches
from ..streaming import jobs
from .common import EVENT_SOURCE_REPEATS, Inputs

UNDATED = "undated"  # the batch of rows without a time


def day_contents(feed: DataFrame, time: str) -> dict[str, str]:
    """Each day of the feed and what tells its content: one row for each calendar day reaches the driver."""
    low_bits = F.xxhash64(*feed.columns).bitwiseAND(F.lit(0xFFFFFFFF))
    days = feed.groupBy(F.to_date(time).alias("day")).agg(F.count(F.lit(1)).alias("rows"), F.sum(low_bits).alias("content")).collect()
    return {r["day"].isoformat() if r["day"] else UNDATED: f"{r['rows']}-{r['content']}" for r in days}


def rows_of_days(feed: DataFrame, time: str, days: list[str]) -> DataFrame:
    """The rows of these days, with their batch. The span of the days reaches the scan, which skips what lies outside."""
    dated = [dt.date.fromisoformat(d) for d in days if d != UNDATED]
    chosen = F.lit(False)
    if dated:
        bound = lambda day: F.lit(day.isoformat()).cast("timestamp_ntz")
        span = (F.col(time) >= bound(min(dated))) & (F.col(time) < bound(max(dated) + dt.timedelta(days=1)))
        chosen = span & F.to_date(time).isin(dated)
    if UNDATED in days:
        chosen = chosen | F.col(time).isNull()
    return feed.where(chosen).withColumn(BATCH, F.coalesce(F.to_date(time).cast("string"), F.lit(UNDATED)))


def merge_days(feed: DataFrame, time: str, table: str, rows_for: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Store `rows_for(feed rows with their batch)` for all days that are new or changed; returns these days."""
    spark, stored = feed.sparkSession, stored_batches(feed.sparkSession, table)
    pending = {day: content for day, content in day_contents(feed, time).items() if stored.get(day, ("",))[0] != content}
    if pending:
        # A row without values stands for each day, so that days that give no rows are known as done.
        contents = spark.createDataFrame(sorted(pending.items()), f"{BATCH} string, {CONTENT} string")
        rows = rows_for(rows_of_days(feed, time, sorted(pending))).join(contents, BATCH)
        write_batches(rows.unionByName(contents, allowMissingColumns=True), table)
    return sorted(pending)


def incremental_user_ip_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-user address counts, kept by received day; the result equals a full rebuild."""
    inp = Inputs(spark, root)
    table = os.path.join(work or work_dir(spark, "incremental_user_ip_counts"), "user_event_ip_counts")
    tracks = inp.t.read("tracks", ["user_id", "context_ip", "context_traits_email", "received_at"])
    merge_days(tracks, "received_at", table, lambda rows: activity.count_events_by_ip([rows] * EVENT_SOURCE_REPEATS, inp.users, [BATCH]))
    return jobs.live_user_ip_counts(spark, table)


def purchase_ip_upsert(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The purchases of all feeds, kept by day, every row once; the result equals a full rebuild."""
    inp = Inputs(spark, root)
    table = os.path.join(work or work_dir(spark, "purchase_ip_upsert"), "user_purchase_ip")
    candidates = purchases.purchase_candidates(inp.t.web_action, inp.t.web_step, [inp.t.ios, inp.t.android])
    by_day = lambda rows: purchases.resolve_purchases(rows, inp.t.billing, inp.users).withColumn(BATCH, F.coalesce(F.to_date("timestamp").cast("string"), F.lit(UNDATED))).distinct()
    merge_days(candidates, "timestamp", table, by_day)
    return jobs.live_purchases(spark, table)
