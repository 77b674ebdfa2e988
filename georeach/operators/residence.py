"""Where users live over time, and what their bills tell about blocks without a ZIP."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ip import ipv4_to_long
from ..functions.text import billing_postal_code
from .range_join import geolocate


def monthly_addresses(tracks: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, ipv4, month, messages): each message once for each user it belongs to.

    A message belongs to its own user, or else to every account of its email.
    """
    messages = tracks.select(
        "message_id", "user_id", F.col("context_traits_email").alias("email"), ipv4_to_long("context_ip").alias("ipv4"), F.trunc("timestamp", "month").alias("month")
    )
    counts = messages.where(F.col("ipv4").isNotNull()).distinct().groupBy("user_id", "email", "ipv4", "month").agg(F.count(F.lit(1)).alias("messages"))
    own = counts.where(F.col("user_id").isNotNull()).drop("email")
    accounts = users.where(F.col("email").isNotNull()).select("email", "user_id").distinct()
    by_email = counts.where(F.col("user_id").isNull() & F.col("email").isNotNull()).drop("user_id").join(accounts, "email").select(*own.columns)
    return own.unionByName(by_email).groupBy("user_id", "ipv4", "month").agg(F.sum("messages").alias("messages"))


def address_zips(addresses: DataFrame, ip_loc: DataFrame) -> DataFrame:
    """Distinct (ipv4, postal_code) of the blocks around each address."""
    zoned = ip_loc.where(F.col("postal_code").isNotNull())
    return geolocate(addresses.select("ipv4").distinct(), zoned, block_cols=["postal_code"]).select("ipv4", "postal_code").distinct()


def home_periods(visits: DataFrame) -> DataFrame:
    """Dated homes from (user_id, postal_code, month, messages), one row for each unbroken run of a user's homes.

    A month's home is the ZIP with the most messages. A user has a row for each
    month at most, so windows over a user stay small.
    """
    at_zip = visits.groupBy("user_id", "month", "postal_code").agg(F.sum("messages").alias("messages"))
    home = at_zip.groupBy("user_id", "month").agg(F.min(F.struct((-F.col("messages")).alias("less"), "postal_code")).alias("home"))
    by_month = Window.partitionBy("user_id").orderBy("month")
    months = home.select("user_id", "month", "home.postal_code", (-F.col("home.less")).alias("messages"))
    moved = F.coalesce((F.lag("postal_code").over(by_month) != F.col("postal_code")).cast("int"), F.lit(0))
    runs = months.withColumn("moved", moved).withColumn("run", F.sum("moved").over(by_month))
    periods = runs.groupBy("user_id", "run", "postal_code").agg(F.min("month").alias("valid_from"), F.sum("messages").cast("long").alias("events"))
    until = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return periods.select("user_id", "postal_code", "valid_from", until.alias("valid_to"), "events")


def billing_zips(billing: DataFrame) -> DataFrame:
    """Distinct (user_id, zip) of users' billing addresses."""
    zips = billing.select(F.col("metadata_id").alias("user_id"), billing_postal_code("address_postal_code").alias("zip"))
    return zips.where(F.col("user_id").isNotNull() & F.col("zip").isNotNull()).distinct()


def voted_zips(blocks: DataFrame, seen: DataFrame, zips: DataFrame) -> DataFrame:
    """(network, postal_code, votes, voters) for every block, by the billing ZIPs of the users seen in it.

    `seen` has the (user_id, ipv4) of users. Each user has one vote for each of
    their ZIPs, however often they were seen. Ties go to the smaller ZIP.
    """
    there = geolocate(seen.distinct(), blocks.select("network", "network_start_integer", "network_last_integer"), block_cols=["network"])
    votes = there.select("network", "user_id").distinct().join(zips, "user_id")
    voters = votes.groupBy("network").agg(F.count_distinct("user_id").alias("voters"))
    best = votes.groupBy("network", "zip").agg(F.count(F.lit(1)).alias("votes")).groupBy("network").agg(F.min(F.struct((-F.col("votes")).alias("less"), "zip")).alias("best"))
    return blocks.select("network").join(best.join(voters, "network"), "network", "left").select(
        "network", F.col("best.zip").alias("postal_code"), F.coalesce(-F.col("best.less"), F.lit(0)).cast("long").alias("votes"), F.coalesce("voters", F.lit(0)).cast("long").alias("voters")
    )
