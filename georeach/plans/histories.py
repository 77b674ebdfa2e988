"""Jobs over the order of events: who used a device, where users moved, what started a membership.

Every function takes a SparkSession and the folder of input tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import identity_in_time, residence
from .common import Inputs


def anonymous_event_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Events that name no user, with the user known on the same device, so that they help to locate that user."""
    inp = Inputs(spark, root)
    tracks = inp.t.read("tracks", ["message_id", "anonymous_id", "user_id", "context_traits_email", "timestamp"])
    return identity_in_time.attributed_to_device_user(tracks, inp.users)


def membership_purchase_match(spark: SparkSession, root: str) -> DataFrame:
    """Each membership with the purchase that started it; without one, its address was never captured."""
    inp = Inputs(spark, root)
    subscriptions = inp.t.read("subscriptions", ["subscription_id", "user_id", "source", "merged_sub_start_time"])
    return identity_in_time.matched_purchases(subscriptions, inp.user_purchase_ip)


def impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive events of a user too far apart for the time between: the account is shared or stolen."""
    inp = Inputs(spark, root)
    return identity_in_time.impossible_moves(inp.t.read("tracks", ["message_id", "user_id", "timestamp", "context_ip"]), inp.ip_location)


def home_zip_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's home ZIPs with their dates, to see who moves into or out of a region."""
    inp = Inputs(spark, root)
    tracks = inp.t.read("tracks", ["message_id", "user_id", "context_traits_email", "context_ip", "timestamp"])
    visits = residence.monthly_addresses(tracks, inp.users)
    return residence.home_periods(visits.join(residence.address_zips(visits, inp.ip_location), "ipv4"))


def block_zip_inference(spark: SparkSession, root: str) -> DataFrame:
    """A ZIP for every ordinary block that lacks one, by the billing addresses of the users seen there."""
    inp = Inputs(spark, root)
    proxy = F.coalesce("is_anonymous_proxy", F.lit(False)) | F.coalesce("is_satellite_provider", F.lit(False))
    blocks = inp.ip_location.where(F.col("network_start_integer").isNotNull() & F.col("postal_code").isNull() & ~proxy)
    seen = inp.resolved_pairs.where(F.col("ipv4").isNotNull()).select("user_id", "ipv4")
    return residence.voted_zips(blocks, seen, residence.billing_zips(inp.t.billing))
