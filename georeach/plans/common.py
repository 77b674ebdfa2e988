"""Shared building blocks of the query plans: the derived tables every job reuses.

`Inputs` wraps one folder of raw tables and exposes the derived relations
(`ip_location`, per-user counts, top IPs, purchases, region lookups) as lazy
DataFrames. Nothing is cached or collected; each property returns a plan that
Spark optimises together with the query that uses it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, audience, blocks, purchases, regions, studies
from ..sources.tables import TRACKS_COLUMNS, Tables

DEFAULT_AREA = "harbor"
DEFAULT_AS_OF = "2025-01-01 00:00:00"
# The event-count job reads the analytics feed in two identical branches and
# sums them, so every count is twice the number of events.
EVENT_SOURCE_REPEATS = 2


class Inputs:
    """Raw and derived relations over one folder of input tables.

    With `published=True` the per-user tables (`user_event_ip_counts`,
    `user_top_ip`, `user_purchase_ip`) are read from the live catalog tables
    that `refresh_user_ip_tables` publishes instead of being recomputed from
    the raw feeds, as a scheduled refresh followed by many questions would
    run them. `published_locations=True` does the same for the range table and
    the region lookups of `refresh_location_tables`.
    """

    def __init__(self, spark: SparkSession, root: str, published: bool = False, published_locations: bool = False):
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)
        self.published = published
        self.published_locations = published_locations

    @cached_property
    def tracks(self) -> DataFrame:
        return self.t.read("tracks", TRACKS_COLUMNS)

    @cached_property
    def users(self) -> DataFrame:
        return self.t.users

    @cached_property
    def ip_location(self) -> DataFrame:
        if self.published_locations:
            return self.spark.table("ip_location")
        return blocks.ip_location(self.t.ip_blocks)

    @cached_property
    def event_counts(self) -> DataFrame:
        """Unranked (user_id, ip, ipv4, num_events), counts doubled."""
        return activity.count_events_by_ip([self.tracks] * EVENT_SOURCE_REPEATS, self.users)

    @cached_property
    def user_event_ip_counts(self) -> DataFrame:
        if self.published:
            return self.spark.table("user_event_ip_counts").select(*activity.COUNT_COLUMNS)
        return activity.rank_user_ips(self.event_counts).select(*activity.COUNT_COLUMNS)

    @cached_property
    def user_top_ip(self) -> DataFrame:
        if self.published:
            return self.spark.table("user_top_ip").select(*activity.TOP_COLUMNS)
        return activity.top_ip_per_user(self.event_counts).select(*activity.TOP_COLUMNS)

    @cached_property
    def resolved_pairs(self) -> DataFrame:
        """Resolved (user_id, ip, ipv4, pairs) without doubling."""
        from ..functions.ip import ipv4_to_long

        return activity.resolved_event_pairs(self.tracks, self.users).withColumn("ipv4", ipv4_to_long("ip"))

    @cached_property
    def user_purchase_ip(self) -> DataFrame:
        if self.published:
            return self.spark.table("user_purchase_ip").select(*purchases.USER_PURCHASE_COLUMNS)
        return purchases.user_purchase_ip(
            self.t.web_action, self.t.web_step, [self.t.ios, self.t.android], self.t.billing, self.users
        )

    @cached_property
    def account_purchases(self) -> DataFrame:
        """Distinct purchases whose users are found by account email, without billing data.

        Models that learn from billing addresses take their features from here.
        """
        accounts = self.users.select("email", F.col("user_id").alias("metadata_id"))
        return purchases.user_purchase_ip(
            self.t.web_action, self.t.web_step, [self.t.ios, self.t.android], accounts, self.users
        )

    @cached_property
    def members(self) -> DataFrame:
        return audience.active_members(self.t.subscriptions, DEFAULT_AS_OF)

    def metro_zipcodes(self, area: str = DEFAULT_AREA) -> DataFrame:
        if self.published_locations:
            return self.spark.table("region_zipcodes").where(F.col("area") == area).select(*regions.LOOKUP_COLUMNS)
        return regions.metro_zipcodes(self.t.zip_source, self.t.metro_cities, area)

    def region_blocks(self, area: str = DEFAULT_AREA) -> DataFrame:
        return blocks.blocks_in_region(self.ip_location, self.metro_zipcodes(area))

    @cached_property
    def zips_by_area(self) -> DataFrame:
        if self.published_locations:
            return self.spark.table("region_zipcodes").select("area", "postal_code").distinct()
        return regions.metro_zipcodes_by_area(self.t.zip_source, self.t.metro_cities)

    @cached_property
    def region_blocks_by_area(self) -> DataFrame:
        return audience.region_blocks_by_area(self.ip_location, self.zips_by_area)

    @cached_property
    def areas(self) -> DataFrame:
        return regions.areas(self.t.metro_cities)

    @cached_property
    def user_purchase_location(self) -> DataFrame:
        return studies.latest_located_purchase(self.user_purchase_ip, self.ip_location)

    @cached_property
    def user_latest_signup(self) -> DataFrame:
        return studies.latest_signup(self.t.signups)

    def audience(self, area: str = DEFAULT_AREA, strategy: str = "any") -> DataFrame:
        return audience.member_audience(
            self.members, self.user_purchase_ip, self.user_top_ip, self.region_blocks(area), strategy
        )

    def audience_by_area(self, strategy: str = "any") -> DataFrame:
        return audience.member_audience(
            self.members, self.user_purchase_ip, self.user_top_ip, self.region_blocks_by_area, strategy, "area"
        )
