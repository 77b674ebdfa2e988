"""Regional audiences at several instants at once.

The instants at which something holds are the bits of a number, bit 0 for the
first. A user's history is so one small value, which aggregates combine before
any shuffle, and the audience of all instants takes one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ip import ipv4_to_long
from .activity import resolved_event_pairs
from .audience import timestamp_ntz
from .range_join import geolocate

MAX_INSTANTS = 62


def first_instant(time: str, instants: Sequence[str]) -> Column:
    """The number of the first instant at which `time` has passed; len(instants) if none."""
    return F.size(F.filter(F.array(*map(timestamp_ntz, instants)), lambda t: t < F.col(time)))


def _bit(n: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), n)


def members_in_time(subs: DataFrame, instants: Sequence[str]) -> DataFrame:
    """(user_id, member): the instants within any of a user's subscriptions; a NULL expiry never counts."""
    start, end = F.col("merged_sub_start_time"), F.col("merged_sub_exp_time")
    during = [F.when((start <= timestamp_ntz(t)) & (end > timestamp_ntz(t)), 1 << i).otherwise(0).cast("long") for i, t in enumerate(instants)]
    return subs.groupBy("user_id").agg(F.bit_or(sum(during[1:], during[0])).alias("member")).where("member != 0")


def top_addresses_in_time(tracks: DataFrame, users: DataFrame, instants: Sequence[str]) -> DataFrame:
    """(user_id, ipv4, during): each user's busiest addresses, and the instants at which they were so.

    At each instant only events received by then count.
    """
    received = tracks.withColumn("at", first_instant("received_at", instants)).where(F.col("at") < len(instants))
    pairs = resolved_event_pairs(received, users, by=["at"])
    so_far = F.array(*[F.sum(F.when(F.col("at") <= i, F.col("pairs"))) for i in range(len(instants))])
    counts = pairs.groupBy("user_id", "ip").agg(so_far.alias("so_far")).select("user_id", "ip", F.posexplode("so_far").alias("at", "events"))
    busiest = F.min(F.struct((-F.col("events")).alias("n"), F.col("ip").isNull().alias("none"), "ip")).alias("top")
    top = counts.where(F.col("events").isNotNull()).groupBy("user_id", "at").agg(busiest)
    return top.groupBy("user_id", ipv4_to_long("top.ip").alias("ipv4")).agg(F.bit_or(_bit(F.col("at"))).alias("during"))


def purchase_addresses_in_time(purchases: DataFrame, instants: Sequence[str]) -> DataFrame:
    """(user_id, ipv4, during): purchase addresses, each from the first instant after its purchase on."""
    known = purchases.withColumn("at", first_instant("timestamp", instants)).where(F.col("at") < len(instants))
    return known.groupBy("user_id", "ipv4").agg((F.lit(1 << len(instants)) - _bit(F.min("at"))).cast("long").alias("during"))


def audience_changes(members: DataFrame, addresses: DataFrame, region_blocks: DataFrame, instants: Sequence[str]) -> DataFrame:
    """(area, month_start, user_id, change) for every instant at which a user joined or left a region's audience.

    Before the first instant all audiences are empty.
    """
    if not 0 < len(instants) <= MAX_INSTANTS:
        raise ValueError(f"between 1 and {MAX_INSTANTS} instants are needed")
    current = addresses.where(F.col("ipv4").isNotNull()).join(members, "user_id")
    located = geolocate(current, region_blocks, block_cols=["area"])
    inside = located.groupBy("area", "user_id").agg(F.bit_or(F.col("during").bitwiseAND(F.col("member"))).alias("inside"))
    each = inside.select("area", "user_id", "inside", F.posexplode(F.array(*map(timestamp_ntz, instants))).alias("at", "month_start"))
    is_in = F.getbit("inside", F.col("at")) == 1
    was_in = F.getbit(F.shiftleft("inside", 1), F.col("at")) == 1
    return each.where(is_in != was_in).select("area", "month_start", "user_id", F.when(is_in, "joined").otherwise("left").alias("change"))
