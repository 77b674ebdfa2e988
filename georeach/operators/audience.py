"""Regional audiences: current members located in a region, and their emails."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .range_join import LAST, START, geolocate
from .sets import union_audiences

STRATEGIES = ("any", "purchase_first")


def timestamp_ntz(value: str | _dt.datetime | Column) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def active_members(subs: DataFrame, as_of: str | _dt.datetime | Column) -> DataFrame:
    """Distinct user ids with a subscription expiring strictly after `as_of`; NULL expiry never counts."""
    return subs.where(F.col("merged_sub_exp_time") > timestamp_ntz(as_of)).select("user_id").distinct()


def region_blocks_by_area(ip_loc: DataFrame, zips_by_area: DataFrame) -> DataFrame:
    """(area, network, bounds, postal_code) of every region's blocks, once per area.

    The (area, postal_code) lookup grows with the number of regions, so the
    join strategy is left to Spark's measured sizes: a broadcast while the
    lookup is under the broadcast threshold, a shuffle join beyond it.
    """
    lookup = zips_by_area.select("area", "postal_code").distinct()
    located = ip_loc.where(F.col(START).isNotNull() & F.col(LAST).isNotNull())
    return located.join(lookup, "postal_code", "inner").select("area", "network", START, LAST, "postal_code")


def member_addresses(members: DataFrame, purchases: DataFrame, top_ips: DataFrame) -> DataFrame:
    """Distinct (user_id, ipv4, source) of members' purchase and busiest addresses."""
    p = purchases.select("user_id", "ipv4", F.lit("purchase").alias("source"))
    t = top_ips.select("user_id", "ipv4", F.lit("top_ip").alias("source"))
    addrs = union_audiences([p.where(F.col("ipv4").isNotNull()), t.where(F.col("ipv4").isNotNull())])
    return member_ips(addrs, members)


def addresses_with_buyers(members: DataFrame, purchases: DataFrame, top_ips: DataFrame) -> DataFrame:
    """`member_addresses` with a flag `buyer` on the rows of members with any purchase row, located or not."""
    p = purchases.select("user_id", "ipv4", F.lit("purchase").alias("source"))
    t = top_ips.select("user_id", "ipv4", F.lit("top_ip").alias("source"))
    rows = member_ips(union_audiences([p, t]), members)
    buyer = F.max(F.col("source") == "purchase").over(Window.partitionBy("user_id"))
    return rows.withColumn("buyer", buyer).where(F.col("ipv4").isNotNull())


def left_out_by_purchases(members: DataFrame, purchases: DataFrame, top_ips: DataFrame, region_blocks: DataFrame) -> DataFrame:
    """Members whom strategy 'any' places in the region and 'purchase_first' does not.

    These are the buyers with their busiest address there but no purchase
    address, so one range join answers for both strategies.
    """
    addrs = addresses_with_buyers(members, purchases, top_ips).where("buyer")
    bought = F.max(F.col("source") == "purchase").alias("bought")
    return geolocate(addrs, region_blocks, block_cols=[]).groupBy("user_id").agg(bought).where(~F.col("bought")).select("user_id")


def member_audience(
    members: DataFrame,
    purchases: DataFrame,
    top_ips: DataFrame,
    region_blocks: DataFrame,
    strategy: str = "any",
    group_col: str | None = None,
) -> DataFrame:
    """Distinct members located in the region's blocks (inclusive bounds).

    'any' takes every purchase address and the busiest address of every
    member. 'purchase_first' judges a member with any purchase row by purchase
    addresses only, and uses the busiest address only for members without one.
    With `group_col` (for example 'area') the blocks carry a region name and
    the result is per (user_id, region).
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    if strategy == "any":
        addrs = member_addresses(members, purchases, top_ips)
    else:
        addrs = addresses_with_buyers(members, purchases, top_ips).where((F.col("source") == "purchase") | ~F.col("buyer"))
    cols = [group_col] if group_col else []
    located = geolocate(addrs, region_blocks, block_cols=cols)
    return located.select("user_id", *cols).distinct()


def contact_emails(audience: DataFrame, users: DataFrame, group_col: str | None = None) -> DataFrame:
    """One row per account in the audience with a non-NULL email; not de-duplicated."""
    with_email = users.select("user_id", "email").where(F.col("email").isNotNull())
    if group_col:
        return with_email.join(audience.select("user_id", group_col), "user_id", "inner").select(group_col, "email")
    return with_email.join(audience.select("user_id"), "user_id", "left_semi").select("email")


def member_ips(user_ips: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of a user-address table that belong to current members."""
    return user_ips.join(members.select("user_id"), "user_id", "left_semi")
