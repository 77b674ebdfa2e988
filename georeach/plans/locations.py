"""Location jobs built on the range join: where users, events and purchases are,
and how regional audiences break down.

Every function takes a SparkSession and the folder of input tables and
returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from ..functions.ip import ipv4_to_long, long_to_ipv4
from ..functions.text import billing_postal_code
from ..operators import activity, audience, studies
from ..operators.ipv6_join import ipv6_audience
from ..operators.range_join import LAST, START, contained_in_any, geolocate
from .common import DEFAULT_AREA, DEFAULT_AS_OF, Inputs


def geolocate_events(spark: SparkSession, root: str) -> DataFrame:
    """Every analytics event paired with each block containing its address."""
    inp = Inputs(spark, root)
    events = inp.t.read("tracks", ["message_id", "user_id", "context_ip"]).select(
        "message_id", "user_id", F.col("context_ip").alias("ip"), ipv4_to_long("context_ip").alias("ipv4")
    )
    # A hash join holds only the blocks of a task's addresses and lets events pass
    # unsorted. So a gateway's events take no memory, and no block is repeated to
    # spread them; adaptive execution splits them once they are many.
    located = geolocate(events, inp.ip_location.hint("shuffle_hash"), block_cols=["network", "postal_code", "geoname_id"])
    # A usable address has one spelling, so its text is written anew and doesn't travel through the join.
    return located.select("message_id", "user_id", long_to_ipv4("ipv4").alias("ip"), "ipv4", "network", "postal_code", "geoname_id")


def region_ip_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The blocks of every region, once per region, with their integer ranges."""
    inp = Inputs(spark, root)
    return inp.region_blocks_by_area.select("area", "network", START, LAST, "postal_code")


def user_latest_signup(spark: SparkSession, root: str) -> DataFrame:
    """Each user's most recent signup and its address."""
    return Inputs(spark, root).user_latest_signup


def user_purchase_location(spark: SparkSession, root: str) -> DataFrame:
    """Each user's newest purchase inside a known block, with that block's ZIP."""
    return Inputs(spark, root).user_purchase_location


def user_signup_ip_share(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the share of events that came from the latest signup address."""
    inp = Inputs(spark, root)
    return studies.signup_ip_share(inp.event_counts, inp.t.signups)


def _home_blocks(inp: Inputs, block_cols=("network", "postal_code")) -> DataFrame:
    return geolocate(inp.user_top_ip.select("user_id", "ip", "ipv4"), inp.ip_location, block_cols=list(block_cols))


def user_home_zip(spark: SparkSession, root: str) -> DataFrame:
    """Each user's busiest address located: one row per containing block."""
    return _home_blocks(Inputs(spark, root)).select("user_id", "ip", "network", "postal_code")


def member_emails_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Member emails for every region at once, tagged with the region."""
    inp = Inputs(spark, root)
    return audience.contact_emails(inp.audience_by_area("any"), inp.users, "area")


def members_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Located current members per region, counting users without an email; 0 when none."""
    inp = Inputs(spark, root)
    counts = inp.audience_by_area("any").groupBy("area").agg(F.count(F.lit(1)).alias("members"))
    return inp.areas.join(counts, "area", "left").select("area", F.coalesce("members", F.lit(0)).cast("long").alias("members"))


def audience_strategy_diff(spark: SparkSession, root: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Users in the union audience that the purchase-first audience leaves out."""
    inp = Inputs(spark, root)
    return audience.left_out_by_purchases(inp.members, inp.user_purchase_ip, inp.user_top_ip, inp.region_blocks(area))


def members_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Current members per ZIP of their located purchase or busiest addresses."""
    inp = Inputs(spark, root)
    addrs = audience.member_addresses(inp.members, inp.user_purchase_ip, inp.user_top_ip)
    zoned = inp.ip_location.where(F.col("postal_code").isNotNull())
    located = geolocate(addrs, zoned, block_cols=["postal_code"]).select("postal_code", "user_id").distinct()
    return located.groupBy("postal_code").agg(F.count(F.lit(1)).cast("long").alias("members"))


def users_missing_location(spark: SparkSession, root: str) -> DataFrame:
    """Current members that no purchase or busiest address locates in any block."""
    inp = Inputs(spark, root)
    addrs = audience.member_addresses(inp.members, inp.user_purchase_ip, inp.user_top_ip)
    located = contained_in_any(addrs, inp.ip_location).select("user_id").distinct()
    missing = inp.members.join(located, "user_id", "left_anti")
    buyers = inp.user_purchase_ip.select("user_id").distinct().withColumn("has_purchase", F.lit(True))
    tops = inp.user_top_ip.select("user_id").withColumn("has_top_ip", F.lit(True))
    return missing.join(buyers, "user_id", "left").join(tops, "user_id", "left").select(
        "user_id",
        F.coalesce("has_purchase", F.lit(False)).alias("has_purchase"),
        F.coalesce("has_top_ip", F.lit(False)).alias("has_top_ip"),
    )


def user_location_best(spark: SparkSession, root: str) -> DataFrame:
    """One location per user: latest located purchase, else the located busiest address.

    With several containing blocks the most specific (greatest start) wins,
    ties by network text; chosen with an aggregate, not a window.
    """
    inp = Inputs(spark, root)
    bought = inp.user_purchase_location.select("user_id", F.lit("purchase").alias("source"), "ip", "postal_code")
    home = _home_blocks(inp, ("network", "postal_code", START))
    best = home.groupBy("user_id").agg(
        F.min(F.struct((-F.col(START)).alias("k"), F.col("network"), F.col("ip"), F.col("postal_code"))).alias("b")
    )
    top = best.select("user_id", F.lit("top_ip").alias("source"), "b.ip", "b.postal_code").join(
        bought.select("user_id"), "user_id", "left_anti"
    )
    return bought.unionByName(top)


def distinct_ip_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct IPv4 address of any feed, located once; unmatched ones with NULL block."""
    inp = Inputs(spark, root)
    feeds = [
        inp.t.read("tracks", ["context_ip"]).select(F.col("context_ip").alias("ip")),
        inp.t.read("web_action", ["context_ip"]).select(F.col("context_ip").alias("ip")),
        inp.t.read("web_step", ["context_ip"]).select(F.col("context_ip").alias("ip")),
        inp.t.read("ios_subscribe", ["context_ip"]).select(F.col("context_ip").alias("ip")),
        inp.t.read("android_subscribe", ["context_ip"]).select(F.col("context_ip").alias("ip")),
        inp.t.read("user_signup_ip", ["ip"]),
    ]
    ips = feeds[0]
    for f in feeds[1:]:
        ips = ips.unionByName(f)
    addrs = ips.select(ipv4_to_long("ip").alias("ipv4")).where(F.col("ipv4").isNotNull()).distinct()
    return geolocate(addrs, inp.ip_location, block_cols=["network", "postal_code"], how="left").select(
        "ipv4", "network", "postal_code"
    )


def unmapped_zip_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of users whose busiest address maps to no ZIP."""
    inp = Inputs(spark, root)
    top = inp.user_top_ip.select("user_id", "ipv4")
    zoned = inp.ip_location.where(F.col("postal_code").isNotNull())
    mapped = contained_in_any(top, zoned).select("user_id").withColumn("mapped", F.lit(True))
    counts = top.join(mapped, "user_id", "left").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.coalesce("mapped", F.lit(False))).alias("mapped")
    )
    return counts.select(
        F.col("users").cast("long"),
        (F.col("users") - F.col("mapped")).cast("long").alias("unmapped"),
        F.try_divide((F.col("users") - F.col("mapped")).cast("double"), F.col("users").cast("double")).alias(
            "unmapped_share"
        ),
    )


def signup_top_ip_match(spark: SparkSession, root: str) -> DataFrame:
    """Users whose busiest address is their latest signup address, and the rest."""
    inp = Inputs(spark, root)
    pairs = inp.user_top_ip.select("user_id", "ip").join(
        inp.user_latest_signup.select("user_id", F.col("ip").alias("signup_ip")), "user_id", "inner"
    )
    same = F.coalesce(F.col("ip") == F.col("signup_ip"), F.lit(False))
    return pairs.agg(F.count_if(same).alias("signup_majority"), F.count_if(~same).alias("not_signup_majority"))


def region_event_share(spark: SparkSession, root: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Per user, the share of identified events whose address lies in the region."""
    inp = Inputs(spark, root)
    pairs = inp.resolved_pairs
    inside = contained_in_any(pairs.where(F.col("ipv4").isNotNull()), inp.region_blocks(area))
    region = inside.groupBy("user_id").agg(F.sum("pairs").alias("region_events"))
    total = pairs.groupBy("user_id").agg(F.sum("pairs").alias("events"))
    out = total.join(region, "user_id", "left").select(
        "user_id", F.col("events").cast("long"), F.coalesce("region_events", F.lit(0)).cast("long").alias("region_events")
    )
    return out.withColumn("share", F.col("region_events").cast("double") / F.col("events").cast("double"))


def users_within_radius(
    spark: SparkSession, root: str, lat: float = 40.75, lon: float = -73.99, radius_km: float = 50.0
) -> DataFrame:
    """Current members whose busiest address is within `radius_km` of a point."""
    inp = Inputs(spark, root)
    home = _home_blocks(inp, ("latitude", "longitude")).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    home = home.join(inp.members, "user_id", "left_semi")
    dist = home.groupBy("user_id").agg(
        F.min(haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))).alias("distance_km")
    )
    return dist.where(F.col("distance_km") <= radius_km)


def month_starts(year: int = 2024, through: str = DEFAULT_AS_OF) -> list[str]:
    """The first instant of each month of `year` and the cut-off."""
    out = [dt.datetime(year, m, 1).strftime("%Y-%m-%d %H:%M:%S") for m in range(1, 13)]
    return out + [through]


def member_trend(spark: SparkSession, root: str, instants: list[str] | None = None) -> DataFrame:
    """Active members at each instant: start <= t < expiry (NULL expiry never counts).

    Each subscription is exploded into the instants it covers, at most the
    number of instants per row, then counted distinct per instant.
    """
    inp = Inputs(spark, root)
    points = [F.lit(t).cast("timestamp_ntz") for t in (instants or month_starts())]
    subs = inp.t.read("subscriptions", ["user_id", "merged_sub_start_time", "merged_sub_exp_time"])
    covered = F.filter(
        F.array(*points), lambda t: (F.col("merged_sub_start_time") <= t) & (F.col("merged_sub_exp_time") > t)
    )
    active = subs.select("user_id", F.explode(covered).alias("month_start")).distinct()
    counts = active.groupBy("month_start").agg(F.count(F.lit(1)).alias("members"))
    grid = spark.createDataFrame([(t,) for t in (instants or month_starts())], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("month_start")
    )
    return grid.join(counts, "month_start", "left").select(
        "month_start", F.coalesce("members", F.lit(0)).cast("long").alias("members")
    )


def billing_zip_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the busiest address ZIP agrees with a billing address ZIP."""
    inp = Inputs(spark, root)
    bill = (
        inp.t.read("billing_customers", ["metadata_id", "address_postal_code"])
        .select(F.col("metadata_id").alias("user_id"), billing_postal_code("address_postal_code").alias("zip"))
        .where(F.col("zip").isNotNull() & F.col("user_id").isNotNull())
        .distinct()
    )
    zoned = inp.ip_location.where(F.col("postal_code").isNotNull())
    home = geolocate(inp.user_top_ip.select("user_id", "ipv4"), zoned, block_cols=["postal_code"]).select(
        "user_id", F.col("postal_code").alias("zip")
    ).distinct()
    home = home.join(bill.select("user_id").distinct(), "user_id", "left_semi")
    matched = home.join(bill, ["user_id", "zip"], "left_semi").select("user_id").distinct().withColumn("same", F.lit(True))
    per_user = home.select("user_id").distinct().join(matched, "user_id", "left")
    same = F.coalesce(F.col("same"), F.lit(False))
    return per_user.agg(
        F.count(F.lit(1)).alias("users"), F.count_if(same).alias("same_zip"), F.count_if(~same).alias("different_zip")
    )


def events_per_zip(spark: SparkSession, root: str) -> DataFrame:
    """Located analytics events and distinct identified users per ZIP.

    Events are counted per address before the range join, and users from the
    distinct resolved (user, address) pairs, so the join sees each address once.
    """
    inp = Inputs(spark, root)
    zoned = inp.ip_location.where(F.col("postal_code").isNotNull())
    per_ip = (
        inp.t.read("tracks", ["context_ip"])
        .select(ipv4_to_long("context_ip").alias("ipv4"))
        .where(F.col("ipv4").isNotNull())
        .groupBy("ipv4")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ip_zip = geolocate(per_ip, zoned, block_cols=["postal_code"]).select("ipv4", "n", "postal_code").distinct()
    events = ip_zip.groupBy("postal_code").agg(F.sum("n").alias("events"))
    users = (
        geolocate(inp.resolved_pairs.select("user_id", "ipv4"), zoned, block_cols=["postal_code"])
        .select("postal_code", "user_id")
        .distinct()
        .groupBy("postal_code")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return events.join(users, "postal_code", "left").select(
        "postal_code", F.col("events").cast("long"), F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )


def daily_purchases_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and buyers per day and ZIP of the purchase address."""
    inp = Inputs(spark, root)
    zoned = inp.ip_location.where(F.col("postal_code").isNotNull())
    rows = inp.user_purchase_ip.where(F.col("timestamp").isNotNull())
    located = geolocate(rows, zoned, block_cols=["postal_code"]).select(
        "user_id", "email", "timestamp", "ip", "ipv4", "postal_code"
    ).distinct()
    return located.groupBy(F.to_date("timestamp").alias("day"), "postal_code").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("users")
    )


def user_ip_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Per identified user: distinct addresses, /24 networks and ZIPs of their events."""
    inp = Inputs(spark, root)
    pairs = inp.resolved_pairs.select("user_id", "ipv4").distinct()
    zoned = inp.ip_location.where(F.col("postal_code").isNotNull())
    zips = geolocate(pairs, zoned, block_cols=["postal_code"]).groupBy("user_id").agg(
        F.count_distinct("postal_code").alias("zips")
    )
    nets = pairs.groupBy("user_id").agg(
        F.count_distinct("ipv4").alias("addresses"), F.count_distinct(F.floor(F.col("ipv4") / 256)).alias("nets_24")
    )
    return nets.join(zips, "user_id", "left").select(
        "user_id",
        F.col("addresses").cast("long"),
        F.col("nets_24").cast("long"),
        F.coalesce("zips", F.lit(0)).cast("long").alias("zips"),
    )


def users_multi_zip(spark: SparkSession, root: str, min_zips: int = 3) -> DataFrame:
    """Identified users whose events come from at least `min_zips` ZIPs."""
    return user_ip_diversity(spark, root).where(F.col("zips") >= min_zips).select("user_id", "zips")


def home_purchase_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance between each block of the busiest address and each block of the latest located purchase."""
    inp = Inputs(spark, root)
    cols = ["network", "latitude", "longitude"]
    has_point = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    top = _home_blocks(inp, cols).where(has_point).select(
        "user_id", F.col("network").alias("top_network"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1")
    )
    bought = geolocate(inp.user_purchase_location.select("user_id", "ipv4"), inp.ip_location, block_cols=cols).where(
        has_point
    ).select(
        "user_id", F.col("network").alias("purchase_network"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2")
    )
    pairs = top.join(bought, "user_id", "inner")
    return pairs.select(
        "user_id", "top_network", "purchase_network", haversine_km("lat1", "lon1", "lat2", "lon2").alias("distance_km")
    )


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Block counts and average block coordinates per ZIP."""
    blocks = Inputs(spark, root).t.read("ip_blocks", ["postal_code", "latitude", "longitude"])
    has_point = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        blocks.where(F.col("postal_code").isNotNull())
        .groupBy("postal_code")
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.count_if(has_point).alias("located"),
            F.avg(F.when(has_point, F.col("latitude"))).alias("latitude"),
            F.avg(F.when(has_point, F.col("longitude"))).alias("longitude"),
        )
    )


def top_ip_drift(spark: SparkSession, root: str, cut: str = "2024-07-01 00:00:00") -> DataFrame:
    """Users whose busiest address after `cut` differs from before it."""
    inp = Inputs(spark, root)
    tracks = inp.t.read("tracks", ["user_id", "context_ip", "context_traits_email", "timestamp"])
    at = F.lit(cut).cast("timestamp_ntz")
    before = activity.user_top_ip([tracks.where(F.col("timestamp") < at)], inp.users)
    after = activity.user_top_ip([tracks.where(F.col("timestamp") >= at)], inp.users)
    both = before.select("user_id", F.col("ip").alias("ip_before")).join(
        after.select("user_id", F.col("ip").alias("ip_after")), "user_id", "inner"
    )
    return both.where(~F.col("ip_before").eqNullSafe(F.col("ip_after")))


def proxy_event_share(spark: SparkSession, root: str) -> DataFrame:
    """Per identified user, the share of located events from proxy or satellite blocks."""
    inp = Inputs(spark, root)
    pairs = inp.resolved_pairs.where(F.col("ipv4").isNotNull())
    flagged = geolocate(pairs, inp.ip_location, block_cols=["is_anonymous_proxy", "is_satellite_provider"])
    per_row = flagged.groupBy("user_id", "ip").agg(
        F.first("pairs").alias("pairs"),
        F.max(F.coalesce(F.col("is_anonymous_proxy") | F.col("is_satellite_provider"), F.lit(False))).alias("proxy"),
    )
    per_user = per_row.groupBy("user_id").agg(
        F.sum("pairs").alias("located"), F.sum(F.when(F.col("proxy"), F.col("pairs")).otherwise(0)).alias("proxy")
    )
    return per_user.select(
        "user_id",
        F.col("located").cast("long"),
        F.col("proxy").cast("long"),
        (F.col("proxy").cast("double") / F.col("located").cast("double")).alias("share"),
    )



def audience_export(spark: SparkSession, root: str, out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Export each region's member emails as one headed CSV folder per region.

    Each export is a complete new folder `<out_dir>/<run id>/area=<area>/`;
    run ids sort by time, so the newest folder is the current hand-off and
    replaces the earlier ones for readers, while earlier exports are left
    for the owner's retention policy rather than deleted. The report is
    computed from the files just written, read back, so it states what was
    handed off: rows per region (repeats kept, 0 for a region with no
    emails) and distinct emails.
    """
    from ..session import work_dir
    from ..sources import files
    from ..sources.publish import new_run_id

    inp = Inputs(spark, root)
    emails = audience.contact_emails(inp.audience_by_area("any"), inp.users, "area")
    path = os.path.join(out_dir or work_dir(spark, "member_emails_by_area"), run_id or new_run_id())
    files.export_csv(emails.select("email", "area"), path, partition_by=["area"])
    written = files.read_partitioned_csv(spark, path, ["email"], ["area"])
    counts = written.groupBy("area").agg(
        F.count(F.lit(1)).alias("emails"), F.count_distinct("email").alias("distinct_emails")
    )
    return inp.areas.join(counts, "area", "left").select(
        "area",
        F.coalesce("emails", F.lit(0)).cast("long").alias("emails"),
        F.coalesce("distinct_emails", F.lit(0)).cast("long").alias("distinct_emails"),
    )


def region_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Current members located in two or more regions at once, with those regions.

    Overlapping city lists (a city in two regions, or a member with addresses
    in two regions) put a member in several audiences. The region list per
    member is bounded by the number of regions.
    """
    inp = Inputs(spark, root)
    per_user = inp.audience_by_area("any").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("regions"), F.sort_array(F.collect_list("area")).alias("areas")
    )
    return per_user.where(F.col("regions") >= 2).select("user_id", F.col("regions").cast("long"), "areas")


def signup_location_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per user with a latest signup and a latest located purchase: are they in the same ZIP?

    The signup address is located like the purchase (every containing block
    with a ZIP); `same_zip` is true when some block ZIP of the signup address
    equals the purchase's ZIP, false otherwise (also when either ZIP is
    unknown).
    """
    inp = Inputs(spark, root)
    bought = inp.user_purchase_location.select("user_id", F.col("postal_code").alias("purchase_zip"))
    signup = inp.user_latest_signup.select("user_id", F.col("ipv4"))
    zoned = inp.ip_location.where(F.col("postal_code").isNotNull())
    signup_zips = geolocate(signup, zoned, block_cols=["postal_code"]).select(
        "user_id", F.col("postal_code").alias("signup_zip")
    )
    matched = signup_zips.join(bought, "user_id").where(F.col("signup_zip") == F.col("purchase_zip"))
    flags = matched.select("user_id").distinct().withColumn("same_zip", F.lit(True))
    both = bought.join(signup.select("user_id"), "user_id", "inner")
    return both.join(flags, "user_id", "left").select(
        "user_id", "purchase_zip", F.coalesce("same_zip", F.lit(False)).alias("same_zip")
    )


def ipv6_audience_gain(spark: SparkSession, root: str) -> DataFrame:
    """Current members whom only their IPv6 addresses place in a region, so that the IPv4 audience misses them."""
    inp = Inputs(spark, root)
    seen = inp.resolved_pairs.select("user_id", "ip").unionByName(inp.user_purchase_ip.select("user_id", "ip"))
    found = ipv6_audience(audience.member_ips(seen, inp.members), inp.region_blocks_by_area, inp.t.read("ip_blocks_v6"), inp.zips_by_area)
    return found.join(inp.audience_by_area("any"), ["area", "user_id"], "left_anti")
