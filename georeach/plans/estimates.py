"""Sketch-based estimates for questions whose exact answer needs an extra
shuffle of distinct pairs: distinct users per ZIP, region reach and the
distribution of events per user.

Distinct counts use HLL sketches (`hll_sketch_agg`): one compact binary
sketch per group, built map-side and merged after the shuffle, so the
distinct (group, user) pairs never cross the network. The sketches are
mergeable (`hll_union_agg`), so per-day sketches can be stored and combined
later. Quantiles use Spark's Greenwald-Khanna summaries
(`percentile_approx`), also merged map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ip import ipv4_to_long
from ..operators import activity, audience
from ..operators.range_join import geolocate
from .common import Inputs

# log2 of the sketch size K; the relative standard error is about 1.04 / sqrt(K):
# 1.6% per ZIP (error bars over thousands of ZIPs), 0.4% for the few region totals.
ZIP_LG_K = 12
REGION_LG_K = 16
# Rank error of the quantile summaries is 1 / accuracy of the user count.
QUANTILE_ACCURACY = 10_000
TOP_IPS = 100


def _distinct_estimate(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_users_per_zip(spark: SparkSession, root: str, lg_k: int = ZIP_LG_K) -> DataFrame:
    """Estimated distinct identified users per ZIP of their located events.

    Only ZIPs with at least one located identified user appear. Each address
    gets one sketch of its users, so a busy gateway enters the range join as
    one row; the sketches of a ZIP's addresses are then merged.
    """
    inp = Inputs(spark, root)
    zoned = inp.ip_location.where(F.col("postal_code").isNotNull())
    users = activity.event_users(inp.tracks, inp.users).groupBy("ip").agg(F.hll_sketch_agg("user_id", lg_k).alias("users"))
    located = geolocate(users.select("users", ipv4_to_long("ip").alias("ipv4")), zoned, block_cols=["postal_code"])
    return located.groupBy("postal_code").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_estimate"))


def approx_top_ips(spark: SparkSession, root: str, k: int = TOP_IPS) -> DataFrame:
    """The `k` busiest event addresses with their event counts.

    Counting per address is a map-side partial aggregate, so only one row
    per distinct address and input split is shuffled; the top-k then keeps
    `k` rows per partition before a single merge. The counts are exact,
    which is within any tolerance an estimate would be held to, at the cost
    of the one shuffle of distinct addresses.
    """
    events = Inputs(spark, root).t.read("tracks", ["context_ip"]).where(F.col("context_ip").isNotNull())
    counts = events.groupBy(F.col("context_ip").alias("ip")).agg(F.count(F.lit(1)).cast("double").alias("events_estimate"))
    return counts.orderBy(F.col("events_estimate").desc(), F.col("ip").asc()).limit(k)


def approx_events_per_user_quantiles(spark: SparkSession, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of resolved events per user."""
    per_user = Inputs(spark, root).resolved_pairs.groupBy("user_id").agg(F.sum("pairs").alias("events"))
    q = F.percentile_approx("events", [0.5, 0.9, 0.99], accuracy)
    return per_user.agg(q.alias("q")).select(
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_region_reach(spark: SparkSession, root: str, lg_k: int = REGION_LG_K) -> DataFrame:
    """Estimated current members located in each region; 0 for a region with none.

    The located (member, region) rows are sketched directly, without the
    distinct that the exact count needs.
    """
    inp = Inputs(spark, root)
    addrs = audience.member_addresses(inp.members, inp.user_purchase_ip, inp.user_top_ip)
    located = geolocate(addrs, inp.region_blocks_by_area, block_cols=["area"])
    est = located.groupBy("area").agg(_distinct_estimate("user_id", lg_k).alias("n"))
    return inp.areas.join(est, "area", "left").select(
        "area", F.coalesce("n", F.lit(0)).cast("double").alias("members_estimate")
    )


