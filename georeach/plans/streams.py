"""Streaming jobs: per-user address counts, busiest address, purchases,
located events, daily ZIP counts and the region audience, kept current as
the feeds grow.

Each function starts its stream over the feeds under `stream_root` (by
default the same folder as the static tables), runs it until every file
present has been processed (`availableNow`), and returns the maintained
table. Run again with the same `work` folder, it resumes from its checkpoint
and processes only files that arrived since. Stores and checkpoints go under
the cluster's shared checkpoint folder unless `work` names another shared
folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audience, purchases, quality
from ..operators.range_join import LAST, START
from ..session import work_dir
from ..streaming import jobs
from ..streaming.sources import stream_table
from .common import DEFAULT_AREA, Inputs
from .core import published


def _work(spark: SparkSession, work: str | None, name: str) -> str:
    return work or work_dir(spark, name)


def _tracks(spark: SparkSession, root: str, stream_root: str | None, max_files: int | None) -> DataFrame:
    return stream_table(spark, stream_root or root, "tracks", max_files)


def _run_counts(spark, root, stream_root, max_files, work) -> str:
    store_path = os.path.join(work, "user_event_ip_counts")
    users = Inputs(spark, root).users.persist()  # read once, not for each micro-batch
    q = jobs.maintain_user_ip_counts(_tracks(spark, root, stream_root, max_files), users, store_path, os.path.join(work, "_checkpoint_counts"))
    q.awaitTermination()
    users.unpersist()
    return store_path


def _run_purchases(spark, root, stream_root, max_files, work) -> str:
    inp = Inputs(spark, root)
    src = stream_root or root
    feeds = {n: stream_table(spark, src, n, max_files) for n in ("web_action", "web_step", "ios_subscribe", "android_subscribe")}
    candidates = purchases.purchase_candidates(
        feeds["web_action"], feeds["web_step"], [feeds["ios_subscribe"], feeds["android_subscribe"]]
    )
    store_path = os.path.join(work, "user_purchase_ip")
    q = jobs.maintain_purchases(candidates, inp.t.billing, inp.users, store_path, os.path.join(work, "_checkpoint_purchases"))
    q.awaitTermination()
    return store_path


def streaming_user_event_ip_counts(
    spark: SparkSession, root: str, stream_root: str | None = None, max_files_per_trigger: int | None = None, work: str | None = None
) -> DataFrame:
    """Ranked per-user, per-address event counts maintained from the event stream."""
    work = _work(spark, work, "streaming_user_event_ip_counts")
    return jobs.live_user_ip_counts(spark, _run_counts(spark, root, stream_root, max_files_per_trigger, work))


def streaming_top_ip(
    spark: SparkSession, root: str, stream_root: str | None = None, max_files_per_trigger: int | None = None, work: str | None = None
) -> DataFrame:
    """Each user's busiest address over the counts that the stream maintains, published as table `live_user_top_ip`."""
    work = _work(spark, work, "streaming_top_ip")
    return published(jobs.live_top_ip(spark, _run_counts(spark, root, stream_root, max_files_per_trigger, work)), "live_user_top_ip")


def streaming_purchase_ip(
    spark: SparkSession, root: str, stream_root: str | None = None, max_files_per_trigger: int | None = None, work: str | None = None
) -> DataFrame:
    """Distinct identified purchases appended from the four purchase feeds' streams."""
    work = _work(spark, work, "streaming_purchase_ip")
    return jobs.live_purchases(spark, _run_purchases(spark, root, stream_root, max_files_per_trigger, work))


def streaming_geolocate_events(
    spark: SparkSession, root: str, stream_root: str | None = None, max_files_per_trigger: int | None = None, work: str | None = None
) -> DataFrame:
    """Located analytics events appended exactly once to a Parquet folder."""
    work = _work(spark, work, "streaming_geolocate_events")
    out = os.path.join(work, "located")
    q = jobs.geolocate_to_files(
        _tracks(spark, root, stream_root, max_files_per_trigger), Inputs(spark, root).ip_location, out, os.path.join(work, "_checkpoint")
    )
    q.awaitTermination()
    return spark.read.parquet(out)


def streaming_daily_events_per_zip(
    spark: SparkSession, root: str, stream_root: str | None = None, max_files_per_trigger: int | None = None, work: str | None = None
) -> DataFrame:
    """Daily located event counts per ZIP by event time, late rows included."""
    work = _work(spark, work, "streaming_daily_events_per_zip")
    store_path = os.path.join(work, "daily_events_per_zip")
    q = jobs.maintain_daily_zip_counts(
        _tracks(spark, root, stream_root, max_files_per_trigger), Inputs(spark, root).ip_location, store_path, os.path.join(work, "_checkpoint")
    )
    q.awaitTermination()
    return jobs.live_daily_zip_counts(spark, store_path)


def watermarked_events_per_zip(
    spark: SparkSession,
    root: str,
    stream_root: str | None = None,
    max_files_per_trigger: int | None = None,
    work: str | None = None,
    lateness: str = "2 days",
) -> DataFrame:
    """Final daily located event counts per ZIP, each day written once after `lateness`.

    Events arriving after the watermark passed their day are discarded. The
    per-ZIP merged address ranges are computed once and written, so every
    micro-batch joins against a stored static table.
    """
    work = _work(spark, work, "watermarked_events_per_zip")
    ranges_path = os.path.join(work, f"zip_ranges-{uuid.uuid4().hex[:12]}")
    loc = Inputs(spark, root).ip_location.where(
        F.col("postal_code").isNotNull() & F.col(START).isNotNull() & F.col(LAST).isNotNull()
    )
    quality.merge_ranges(loc, ["postal_code"], START, LAST).write.mode("errorifexists").parquet(ranges_path)
    out = os.path.join(work, "daily")
    q = jobs.watermarked_zip_counts(
        _tracks(spark, root, stream_root, max_files_per_trigger),
        spark.read.parquet(ranges_path),
        out,
        os.path.join(work, "_checkpoint"),
        lateness,
    )
    q.awaitTermination()
    return spark.read.schema(jobs.ZIP_DAY_SCHEMA).parquet(out)


def streaming_member_audience(
    spark: SparkSession,
    root: str,
    stream_root: str | None = None,
    max_files_per_trigger: int | None = None,
    work: str | None = None,
    area: str = DEFAULT_AREA,
) -> DataFrame:
    """Current members located in the region, over the live count and purchase tables.

    Both tables are maintained by their streams; the audience is a query over
    all their batches, so it is current whenever it is read.
    """
    work = _work(spark, work, "streaming_member_audience")
    counts = _run_counts(spark, root, stream_root, max_files_per_trigger, work)
    bought = _run_purchases(spark, root, stream_root, max_files_per_trigger, work)
    inp = Inputs(spark, root)
    return audience.member_audience(
        inp.members, jobs.live_purchases(spark, bought), jobs.live_top_ip(spark, counts), inp.region_blocks(area), "any"
    )
