"""Per-user address activity: event counts per (user, IP), ranks and the top IP."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ip import ipv4_to_long
from .identity import account_identities, drop_unidentified, resolve_user_ids
from .sets import union_sources

COUNT_COLUMNS = ("user_id", "ip", "ipv4", "num_events", "num_events_rank")
TOP_COLUMNS = ("user_id", "ip", "ipv4", "num_events")


def event_users(tracks: DataFrame, users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(user_id, ip, pairs) of resolved events, apart for each value of the columns `by`; pairs may repeat.

    Events are first counted per (own user_id, email, ip), which collapses the
    hot kiosk account and gateway addresses before any shuffle join; the counts
    then resolve identity by email. Unresolved events drop.
    """
    pre = tracks.groupBy(
        *by, "user_id", F.col("context_traits_email").alias("email"), F.col("context_ip").alias("ip")
    ).agg(F.count(F.lit(1)).alias("pairs"))
    return drop_unidentified(resolve_user_ids(pre, account_identities(users), "email"))


def resolved_event_pairs(tracks: DataFrame, users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """`event_users` summed to one row per (user_id, ip) and value of the columns `by`.

    `pairs` is the number of (event, matching account) pairs, so an email
    shared by two accounts counts an event for both.
    """
    return event_users(tracks, users, by).groupBy(*by, "user_id", "ip").agg(F.sum("pairs").alias("pairs"))


def count_events_by_ip(sources: Sequence[DataFrame], users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Event counts per resolved (user_id, ip, ipv4) summed over `sources`, apart for each value of the columns `by`.

    A source listed twice counts twice. Identical DataFrame objects are counted
    once and weighted by how often they appear, so repeating a source costs no
    extra scan. A NULL ip is a group of its own.
    """
    weights: dict[int, list] = {}
    for df in sources:
        entry = weights.setdefault(id(df), [df, 0])
        entry[1] += 1
    parts = [
        resolved_event_pairs(df, users, by).select(*by, "user_id", "ip", (F.col("pairs") * w).alias("num_events"))
        for df, w in weights.values()
    ]
    merged = union_sources(parts)
    if len(parts) > 1:
        merged = merged.groupBy(*by, "user_id", "ip").agg(F.sum("num_events").alias("num_events"))
    return merged.select(*by, "user_id", "ip", ipv4_to_long("ip").alias("ipv4"), F.col("num_events").cast("long"))


def rank_order(count_col: str = "num_events", ip_col: str = "ip") -> list:
    """Busiest first; ties by IP text ascending in byte order, NULL last."""
    return [F.col(count_col).desc(), F.col(ip_col).asc_nulls_last()]


# Leading characters of an address that part one user's equally busy addresses into groups.
# IPv6 addresses, known by a colon among the first characters, often share those and need more.
GROUP_PREFIX, GROUP_PREFIX_V6 = 5, 12


def group_prefix(ip: Column) -> Column:
    """The part of an address that names its group; groups sort as their addresses do."""
    short = F.substring(ip, 1, GROUP_PREFIX)
    return F.coalesce(F.when(short.contains(":"), F.substring(ip, 1, GROUP_PREFIX_V6)).otherwise(short), F.lit(""))


def rank_user_ips(counts: DataFrame) -> DataFrame:
    """Number each user's addresses 1, 2, ... by falling event count as `num_events_rank`.

    (user_id, ip) must be unique. Rows are numbered within small groups (one
    user, one event count, one address prefix), and the user's rows in earlier
    groups are added. A user with millions of addresses so spreads over many
    tasks, and only the group sizes of a user meet in one.
    """
    grouped = counts.withColumns(
        {"_null": F.col("ip").isNull(), "_prefix": group_prefix(F.col("ip"))}
    )
    group = ["user_id", "num_events", "_null", "_prefix"]
    in_order = Window.partitionBy("user_id").orderBy(F.col("num_events").desc(), "_null", "_prefix")
    earlier = F.sum("_rows").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    offsets = grouped.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_before", F.coalesce(earlier, F.lit(0)))
    position = F.row_number().over(Window.partitionBy(*group).orderBy("ip"))
    ranked = grouped.withColumn("_position", position).join(offsets.drop("_rows"), group)
    return ranked.select(*counts.columns, (F.col("_position") + F.col("_before")).cast("int").alias("num_events_rank"))


def top_ip_per_user(counts: DataFrame) -> DataFrame:
    """Each user's rank-1 address, found with an aggregate rather than a window.

    The minimum of (-num_events, ip is NULL, ip) is the rank-1 row; `min` over
    a struct combines partially before the shuffle, so a user with millions of
    addresses never gathers them in one task.
    """
    best = F.min(
        F.struct(
            (-F.col("num_events")).alias("neg"),
            F.col("ip").isNull().alias("ip_null"),
            F.col("ip").alias("ip"),
            F.col("ipv4").alias("ipv4"),
            F.col("num_events").alias("num_events"),
        )
    ).alias("best")
    return counts.groupBy("user_id").agg(best).select("user_id", "best.ip", "best.ipv4", "best.num_events")


def user_event_ip_counts(sources: Sequence[DataFrame], users: DataFrame) -> DataFrame:
    """Ranked event counts per resolved user and IP."""
    return rank_user_ips(count_events_by_ip(sources, users)).select(*COUNT_COLUMNS)


def user_top_ip(sources: Sequence[DataFrame], users: DataFrame) -> DataFrame:
    """Each user's busiest IP, from raw events."""
    return top_ip_per_user(count_events_by_ip(sources, users)).select(*TOP_COLUMNS)


def with_ipv4(df: DataFrame, ip_col: str = "ip", out: str = "ipv4") -> DataFrame:
    """Adds the integer join key of an address column (NULL unless a dotted quad)."""
    return df.withColumn(out, ipv4_to_long(ip_col))


def merge_event_counts(parts: Sequence[DataFrame]) -> DataFrame:
    """Sum per-source (user_id, ip, ipv4, events) counts as `num_events`, known users only."""
    merged = drop_unidentified(union_sources([p.select("user_id", "ip", "ipv4", "events") for p in parts]))
    return merged.groupBy("user_id", "ip", "ipv4").agg(F.sum("events").cast("long").alias("num_events"))
