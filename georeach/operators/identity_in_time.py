"""Who was behind an event, told by other events of the device or of the user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from ..functions.ip import cidr_size, ipv4_to_long
from .identity import account_identities
from .in_time import with_nearest_marks, with_previous
from .range_join import geolocate

FASTEST_KMH = 900.0
MATCH_WITHIN = "INTERVAL 168 HOURS"


def attributed_to_device_user(tracks: DataFrame, users: DataFrame) -> DataFrame:
    """Messages that neither an own id nor an account's email identifies, with the user known on the same device.

    The last identified message up to an event's time counts, else the first
    one after it. Of several users at one time, the smallest id counts.
    """
    columns = ["message_id", "anonymous_id", "timestamp"]
    unnamed = tracks.where(F.col("user_id").isNull()).select(*columns, F.col("context_traits_email").alias("email")).distinct()
    # Null emails stay out of the join: they would all meet in one task.
    unknown = unnamed.where(F.col("email").isNotNull()).join(account_identities(users).select("email"), "email", "left_anti")
    events = unknown.select(columns).unionByName(unnamed.where(F.col("email").isNull()).select(columns))
    known = tracks.where(F.col("user_id").isNotNull()).groupBy("anonymous_id", "timestamp").agg(F.min("user_id").alias("user_id"))
    found = with_nearest_marks(events, known, "anonymous_id", "timestamp")
    mark = F.coalesce("before", "after")
    direction = F.when(F.col("before").isNotNull(), "earlier").when(F.col("after").isNotNull(), "later")
    return found.select("message_id", "anonymous_id", mark["user_id"].alias("user_id"), mark["timestamp"].alias("identified_at"), direction.alias("direction"))


def matched_purchases(subscriptions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every membership with the purchase nearest to its start, if there is one within a week."""
    starts = subscriptions.select("subscription_id", "user_id", "source", F.col("merged_sub_start_time").alias("timestamp"))
    # Of purchases at one time, the smallest address counts; a missing one comes last.
    bought = purchases.groupBy("user_id", "timestamp").agg(F.min(F.struct(F.col("ip").isNull().alias("none"), "ip")).alias("from"))
    found = with_nearest_marks(starts, bought, "user_id", "timestamp")
    near = lambda gap: F.coalesce(gap <= F.expr(MATCH_WITHIN), F.lit(False))
    since, until = F.col("timestamp") - F.col("before.timestamp"), F.col("after.timestamp") - F.col("timestamp")
    match = F.when(near(since) & F.coalesce(since <= until, F.lit(True)), F.col("before")).when(near(until), F.col("after"))
    return found.withColumn("match", match).select("subscription_id", "user_id", "source", F.col("match.timestamp").alias("purchase_time"), F.col("match.from.ip").alias("ip"))


def smallest_blocks(addresses: DataFrame, ip_loc: DataFrame) -> DataFrame:
    """(ipv4, latitude, longitude, accuracy_radius) of the smallest block with coordinates around each distinct address."""
    placed = ip_loc.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    place = ["latitude", "longitude", "accuracy_radius"]
    located = geolocate(addresses.select("ipv4").distinct(), placed, block_cols=["network", *place])
    smallest = F.min(F.struct(cidr_size("network").alias("size"), "network", *place)).alias("block")
    return located.groupBy("ipv4").agg(smallest).select("ipv4", *[f"block.{c}" for c in place])


def impossible_moves(tracks: DataFrame, ip_loc: DataFrame, fastest_kmh: float = FASTEST_KMH) -> DataFrame:
    """Messages of a user that are farther from the one before than anyone travels in the time between.

    The accuracy radii of both places are taken off the distance.
    """
    own = tracks.where(F.col("user_id").isNotNull()).select("message_id", "user_id", "timestamp", ipv4_to_long("context_ip").alias("ipv4"))
    events = own.where(F.col("ipv4").isNotNull())
    located = events.join(smallest_blocks(events, ip_loc), "ipv4").drop("ipv4")
    before = F.col("previous")
    # A redelivered message follows its copy and makes no pair with it.
    copy = F.struct(*located.columns).eqNullSafe(F.struct(*[before[c].alias(c) for c in located.columns]))
    pairs = with_previous(located, "user_id", ["timestamp", "message_id"]).where(before.isNotNull() & ~copy)
    seconds = (F.col("timestamp") - before["timestamp"]).cast("interval second").cast("decimal(18,6)").cast("double")
    moves = pairs.select(
        "user_id",
        "message_id",
        before["message_id"].alias("previous_message_id"),
        haversine_km(before["latitude"], before["longitude"], F.col("latitude"), F.col("longitude")).alias("distance_km"),
        seconds.alias("seconds"),
        (F.coalesce("accuracy_radius", F.lit(0)) + F.coalesce(before["accuracy_radius"], F.lit(0))).alias("radii"),
    )
    return moves.where(F.col("distance_km") - F.col("radii") > fastest_kmh * F.col("seconds") / 3600).drop("radii")
