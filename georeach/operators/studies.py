"""Studies of how well the location signals agree: top IP, purchase and signup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .range_join import geolocate


def latest_per_user(df: DataFrame, *order) -> DataFrame:
    """The first row per user in `order`.

    The rank filter sits right above the window, so Spark inserts a partial
    per-user limit before the shuffle and a hot user sends one row per task.
    """
    w = Window.partitionBy("user_id").orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_signup(signups: DataFrame) -> DataFrame:
    """Each user's newest signup (NULL timestamps last; ties by ip, NULL last)."""
    return latest_per_user(
        signups.select("user_id", "timestamp", "ip", "ipv4"),
        F.col("timestamp").desc_nulls_last(),
        F.col("ip").asc_nulls_last(),
    )


def latest_located_purchase(purchases: DataFrame, ip_loc: DataFrame) -> DataFrame:
    """Each user's newest purchase among those inside a block, with that block's ZIP.

    The range join comes before the ranking, so a newer purchase outside every
    block is skipped. Ties break by ip, then postal_code, ascending, NULL last.
    """
    located = geolocate(
        purchases.select("user_id", "timestamp", "ip", "ipv4"), ip_loc, block_cols=["postal_code"]
    ).select("user_id", "timestamp", "ip", "ipv4", "postal_code")
    return latest_per_user(
        located,
        F.col("timestamp").desc_nulls_last(),
        F.col("ip").asc_nulls_last(),
        F.col("postal_code").asc_nulls_last(),
    )


def purchase_agreement(top_ips: DataFrame, purchases: DataFrame, ip_loc: DataFrame) -> DataFrame:
    """One row comparing each user's busiest IP with their latest located purchase.

    Flags are TRUE or unknown, never FALSE, so 'not the same ZIP' includes
    unknown ZIPs. Each user is reduced to four flags with one aggregate before
    the counts, so no step gathers a user's rows in a window.
    """
    anchor = latest_located_purchase(purchases, ip_loc).select(
        "user_id", F.col("ip").alias("anchor_ip"), F.col("postal_code").alias("anchor_zip")
    )
    top = geolocate(top_ips.select("user_id", "ip", "ipv4"), ip_loc, block_cols=["postal_code"])
    pairs = top.join(anchor, "user_id", "inner")
    same_zip = F.col("postal_code") == F.col("anchor_zip")
    same_ip = F.col("ip") == F.col("anchor_ip")
    per_user = pairs.groupBy("user_id").agg(
        F.max(F.coalesce(same_zip, F.lit(False))).alias("zip_true"),
        F.max(same_zip.isNull() | ~same_zip).alias("zip_unknown"),
        F.max(F.coalesce(same_ip, F.lit(False))).alias("ip_true"),
        F.max(same_ip.isNull() | ~same_ip).alias("ip_unknown"),
    )
    return per_user.agg(
        F.count_if("zip_true").alias("same_purchase_signup_zip"),
        F.count_if("zip_unknown").alias("not_same_purchase_signup_zip"),
        F.count_if("ip_true").alias("purchase_majority"),
        F.count_if("ip_unknown").alias("not_purchase_majority"),
        F.count(F.lit(1)).alias("all_users"),
    )


def signup_ip_share(counts: DataFrame, signups: DataFrame) -> DataFrame:
    """Per user: latest signup ip, events at it, all events and their ratio.

    (user_id, ip) is unique in the counts, so one aggregate per user gives both
    the user's total and the events at the signup address.
    """
    latest = latest_signup(signups).select("user_id", F.col("ip").alias("signup_ip"))
    joined = counts.select("user_id", "ip", "num_events").join(latest, "user_id", "inner")
    per_user = joined.groupBy("user_id", "signup_ip").agg(
        F.max(F.when(F.col("ip") == F.col("signup_ip"), F.col("num_events"))).alias("signup_ip_events"),
        F.sum("num_events").alias("all_events"),
    )
    return per_user.select(
        "user_id",
        "signup_ip",
        F.col("signup_ip_events").cast("long"),
        F.col("all_events").cast("long"),
        F.try_divide(F.col("signup_ip_events").cast("double"), F.col("all_events").cast("double")).alias("ratio"),
    )


def signup_majority(counts: DataFrame, signups: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row: users with a signup-IP share above `threshold`, and at or below it.

    A user with no events at the signup address has no ratio and is in neither count.
    """
    shares = signup_ip_share(counts, signups)
    return shares.agg(
        F.count_if(F.col("ratio") > threshold).alias("above_50"),
        F.count_if(F.col("ratio") <= threshold).alias("below_50"),
    )


def with_user_total(counts: DataFrame, count_col: str = "num_events") -> DataFrame:
    """Adds each user's total over all their rows as `all_events` (whole-partition frame)."""
    return counts.withColumn("all_events", F.sum(count_col).over(Window.partitionBy("user_id")))


def join_anchor(counts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Pairs each user-address row with the user's anchor (latest purchase or signup); users without one drop out."""
    return counts.join(anchors, "user_id", "inner")


def flag_anchor_ip(df: DataFrame, prefix: str, ip_col: str = "ip", count_col: str = "num_events") -> DataFrame:
    """`<prefix>_ip_flag` TRUE where the address text equals `<prefix>_ip`, and
    `<prefix>_ip_events` the row's count there; both NULL on other rows."""
    flag = F.when(F.col(ip_col) == F.col(f"{prefix}_ip"), F.lit(True))
    return df.withColumn(f"{prefix}_ip_flag", flag).withColumn(
        f"{prefix}_ip_events", F.when(F.col(f"{prefix}_ip_flag"), F.col(count_col))
    )


def flag_same_postal_code(df: DataFrame, zip_col: str = "postal_code", anchor_col: str = "anchor_zip") -> DataFrame:
    """`same_postal_code` TRUE when both ZIPs are equal, else NULL (unknown counts as not the same);
    the ZIPs are shown with a missing one as the text 'NULL', after comparing the raw values."""
    same = F.when(F.col(zip_col) == F.col(anchor_col), F.lit(True))
    return (
        df.withColumn("same_postal_code", same)
        .withColumn(zip_col, F.coalesce(F.col(zip_col), F.lit("NULL")))
        .withColumn(anchor_col, F.coalesce(F.col(anchor_col), F.lit("NULL")))
    )


def count_users_where(df: DataFrame, conditions: dict) -> DataFrame:
    """One row of exact distinct-user counts, one column per named condition."""
    return df.agg(*[F.count_distinct(F.when(cond, F.col("user_id"))).alias(name) for name, cond in conditions.items()])
