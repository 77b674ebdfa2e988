"""Grouping user ids into clusters: accounts tied by shared emails or devices,
and households tied by shared home-like addresses.

Every function takes a SparkSession and the folder of input tables and
returns (user_id, cluster_id, cluster_size), one row per user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components, group_star_edges
from .common import Inputs

# An address used by more distinct users than this is a gateway, not a home.
MAX_HOUSEHOLD_USERS = 20


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of user ids joined by an equal account email or a shared device id.

    Nodes are the account ids and the ids seen on analytics events. Each
    email and each anonymous (device) id links its users to the smallest of
    them, which keeps the components and gives one edge per user and group.
    """
    inp = Inputs(spark, root)
    accounts = inp.t.read("users_raw", ["user_id", "email"])
    events = inp.t.read("tracks", ["user_id", "anonymous_id"]).where(F.col("user_id").isNotNull())
    nodes = accounts.select("user_id").unionByName(events.select("user_id"))
    edges = group_star_edges(accounts, "email", "user_id").unionByName(
        group_star_edges(events, "anonymous_id", "user_id")
    )
    return connected_components(nodes, edges)


def household_clusters(spark: SparkSession, root: str, max_users: int = MAX_HOUSEHOLD_USERS) -> DataFrame:
    """Connected components of identified users joined by a shared home-like address.

    An address (integer IPv4) is home-like when at most `max_users` distinct
    resolved users have events on it; busier gateways are ignored. Users
    with no shared address are singletons.
    """
    inp = Inputs(spark, root)
    pairs = inp.resolved_pairs.select("user_id", "ipv4")
    on_address = pairs.where(F.col("ipv4").isNotNull()).distinct()
    homes = on_address.groupBy("ipv4").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") <= max_users)
    edges = group_star_edges(on_address.join(homes.select("ipv4"), "ipv4", "left_semi"), "ipv4", "user_id")
    return connected_components(pairs.select("user_id"), edges)
