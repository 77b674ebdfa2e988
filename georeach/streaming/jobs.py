"""Continuously maintained tables fed by Structured Streaming.

Two patterns are used:

* A folder per micro-batch (`foreachBatch`). The micro-batch is a static
  DataFrame, so the same batch operators as the full rebuild aggregate it,
  and its own counts or rows are written as one batch (`sources.batches`).
  Readers sum the batches. Spark replays an unfinished micro-batch with the
  same id and the same files after a restart, and a batch that is stored is
  not written again, so every row counts exactly once.
* Native stateful aggregation with a watermark (`watermarked_zip_counts`),
  where late data past the allowance is meant to be dropped and each day is
  emitted once, final, to an append-only file sink.

Static tables (accounts, billing identities, blocks) are joined inside each
micro-batch or as stream-static joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.ip import ipv4_to_long
from ..operators import activity, purchases
from ..operators.range_join import geolocate
from ..sources.batches import BATCH, CONTENT, read_batches, stored_batches, write_batches

COUNTS_SCHEMA = "user_id string, ip string, ipv4 bigint, num_events bigint"
PURCHASES_SCHEMA = "user_id string, email string, timestamp timestamp_ntz, ip string, ipv4 bigint"
ZIP_DAY_SCHEMA = "day date, postal_code string, events bigint"
# The per-user counts are summed over two identical branches of the feed.
EVENT_SOURCE_REPEATS = 2


def _start(
    stream: DataFrame, table: str, rows_of: Callable[[DataFrame], DataFrame], checkpoint: str, available_now: bool, name: str
) -> StreamingQuery:
    """Store `rows_of(micro-batch)` as one batch of `table` for each micro-batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in stored_batches(batch.sparkSession, table):
            write_batches(rows_of(batch).withColumns({BATCH: F.lit(str(batch_id)), CONTENT: F.lit("stream")}), table)

    writer = stream.writeStream.queryName(name).foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def maintain_user_ip_counts(
    events: DataFrame, users: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-user, per-address event counts current from an event stream."""
    counts = lambda batch: activity.count_events_by_ip([batch] * EVENT_SOURCE_REPEATS, users)
    return _start(events, table, counts, checkpoint, available_now, "user_event_ip_counts")


def summed_user_ip_counts(spark: SparkSession, table: str) -> DataFrame:
    """(user_id, ip, ipv4, num_events) over all batches of a count table."""
    counts = read_batches(spark, table, COUNTS_SCHEMA).where(F.col("user_id").isNotNull())
    return counts.groupBy("user_id", "ip", "ipv4").agg(F.sum("num_events").alias("num_events"))


def live_user_ip_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts over all batches, ranked per user."""
    return activity.rank_user_ips(summed_user_ip_counts(spark, table)).select(*activity.COUNT_COLUMNS)


def live_top_ip(spark: SparkSession, table: str) -> DataFrame:
    """Each user's busiest address over all batches."""
    return activity.top_ip_per_user(summed_user_ip_counts(spark, table)).select(*activity.TOP_COLUMNS)


def maintain_purchases(
    candidates: DataFrame,
    billing: DataFrame,
    users: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Add the purchases of identified users as they arrive.

    `candidates` is the union of the purchase feeds' streams in the shape of
    `purchases.purchase_candidates`; identity recovery runs per micro-batch
    against the static billing and account tables.
    """
    rows = lambda batch: purchases.resolve_purchases(batch, billing, users).distinct()
    return _start(candidates, table, rows, checkpoint, available_now, "user_purchase_ip")


def live_purchases(spark: SparkSession, table: str) -> DataFrame:
    """Every purchase once, in however many batches it arrived."""
    return read_batches(spark, table, PURCHASES_SCHEMA).where(F.col("user_id").isNotNull()).distinct()


def located_events(events: DataFrame, ip_location: DataFrame) -> DataFrame:
    """Stream-static range join of events to every block containing their address."""
    rows = events.select(
        "message_id", "user_id", F.col("context_ip").alias("ip"), ipv4_to_long("context_ip").alias("ipv4")
    )
    located = geolocate(rows, ip_location, block_cols=["network", "postal_code", "geoname_id"], spread_by="message_id")
    return located.select("message_id", "user_id", "ip", "ipv4", "network", "postal_code", "geoname_id")


def geolocate_to_files(
    events: DataFrame, ip_location: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append located events to a Parquet folder; the file sink's log makes output exactly-once."""
    writer = (
        located_events(events, ip_location)
        .writeStream.queryName("geolocate_events")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_zip_delta(events: DataFrame, zoned_blocks: DataFrame) -> DataFrame:
    """(day, postal_code, events) of one batch: a row counts once per ZIP of its blocks.

    Rows are first counted per (day, address), so the range join sees each
    address of the day once.
    """
    per_ip = (
        events.select(F.to_date("timestamp").alias("day"), ipv4_to_long("context_ip").alias("ipv4"))
        .where(F.col("ipv4").isNotNull())
        .groupBy("day", "ipv4")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    zips = geolocate(per_ip, zoned_blocks, block_cols=["postal_code"]).select("day", "ipv4", "n", "postal_code").distinct()
    return zips.groupBy("day", "postal_code").agg(F.sum("n").cast("long").alias("events"))


def maintain_daily_zip_counts(
    events: DataFrame, ip_location: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Daily located event counts per ZIP by event time; late rows update their own day."""
    zoned = ip_location.where(F.col("postal_code").isNotNull())
    return _start(events, table, lambda batch: daily_zip_delta(batch, zoned), checkpoint, available_now, "daily_events_per_zip")


def live_daily_zip_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, ZIP_DAY_SCHEMA).groupBy("day", "postal_code").agg(F.sum("events").alias("events"))


def event_instant(col: str = "timestamp"):
    """A wall-clock (time-zone-less) timestamp read as UTC, as the watermark needs."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(col)))


def watermarked_zip_counts(
    events: DataFrame,
    zip_ranges: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Daily located event counts per ZIP, each day written once after `lateness`.

    `zip_ranges` holds each ZIP's blocks merged into disjoint ranges
    (postal_code, network_start_integer, network_last_integer), so an address
    matches a ZIP at most once and no per-row de-duplication is needed. Rows
    arriving after the watermark has passed their day are dropped, as
    intended. A day is emitted only once the watermark passes its end, so the
    newest days appear after later data arrives.
    """
    rows = events.select(event_instant().alias("event_time"), ipv4_to_long("context_ip").alias("ipv4"))
    located = geolocate(rows.withWatermark("event_time", lateness), zip_ranges, block_cols=["postal_code"], spread_by="event_time")
    counts = (
        located.groupBy(F.window("event_time", "1 day").alias("w"), "postal_code")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"),
            "postal_code",
            F.col("events").cast("long"),
        )
    )
    writer = (
        counts.writeStream.queryName("watermarked_events_per_zip")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
