"""Reading the raw input tables.

Inputs are Parquet tables named after their role (`tracks`, `ip_blocks`, ...)
in one folder. Every reader selects only the columns a job uses, so the
Parquet scan's ReadSchema carries just those and filters reach the scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Columns each job reads from the raw tables.
TRACKS_COLUMNS = ("user_id", "context_ip", "context_traits_email")
USERS_COLUMNS = ("user_id", "email")
BILLING_COLUMNS = ("email", "metadata_id")
WEB_ACTION_COLUMNS = ("user_id", "timestamp", "context_ip", "email", "type", "path")
WEB_STEP_COLUMNS = ("user_id", "timestamp", "context_ip", "context_page_url", "step")
APP_FEED_COLUMNS = ("user_id", "timestamp", "context_ip", "status")
SUBSCRIPTION_COLUMNS = ("user_id", "merged_sub_exp_time")
SIGNUP_COLUMNS = ("user_id", "timestamp", "ip", "ipv4")
ZIP_COLUMNS = ("Zipcode", "City", "State", "LocationType")
CITY_COLUMNS = ("area", "State", "City")


# Declared layout of the input tables. Reading with a declared schema skips
# the footer read of schema inference when the plan is built, and a file
# whose column types differ fails at the scan instead of surfacing as wrong
# results downstream. Columns absent from a file read as NULL.
TABLE_SCHEMAS = {
    "tracks": "message_id string, anonymous_id string, user_id string, event string, context_ip string, context_traits_email string, context_user_agent string, context_page_url string, timestamp timestamp_ntz, received_at timestamp_ntz",
    "users_raw": "user_id string, email string, status string, signup_platform string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "billing_customers": "customer_id string, email string, metadata_id string, address_postal_code string, currency string, delinquent boolean, created timestamp_ntz",
    "web_action": "message_id string, user_id string, timestamp timestamp_ntz, context_ip string, email string, type string, path string",
    "web_step": "message_id string, user_id string, timestamp timestamp_ntz, context_ip string, context_page_url string, step string",
    "ios_subscribe": "message_id string, user_id string, timestamp timestamp_ntz, context_ip string, status string, product_id string, context_app_version string",
    "android_subscribe": "message_id string, user_id string, timestamp timestamp_ntz, context_ip string, status string, product_id string, context_app_version string",
    "subscriptions": "user_id string, subscription_id bigint, plan string, source string, merged_sub_start_time timestamp_ntz, merged_sub_exp_time timestamp_ntz",
    "user_signup_ip": "user_id string, timestamp timestamp_ntz, ip string, ipv4 bigint",
    "ip_blocks": "network string, geoname_id bigint, registered_country_geoname_id bigint, represented_country_geoname_id bigint, is_anonymous_proxy boolean, is_satellite_provider boolean, postal_code string, latitude double, longitude double, accuracy_radius bigint",
    "ip_blocks_v6": "network string, geoname_id bigint, registered_country_geoname_id bigint, represented_country_geoname_id bigint, is_anonymous_proxy boolean, is_satellite_provider boolean, postal_code string, latitude double, longitude double, accuracy_radius bigint",
    "zip_source": "RecordNumber bigint, Zipcode string, ZipCodeType string, City string, State string, LocationType string, Lat double, Long double, Decommissioned boolean, EstimatedPopulation bigint",
    "metro_cities": "area string, State string, City string",
}


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root`: a Parquet file or folder `name.parquet`."""
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table `name` from `root`, keeping only `columns` when given.

    Tables with a declared layout are read with it; others infer their schema.
    """
    reader = spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the raw tables of one folder.

    Each table's files are listed and its footer read once per instance (one
    job's plan); every use then projects its own columns from that scan, so
    each Parquet scan in the plan still reads only the columns it needs and
    identical subplans share exchanges. Nothing is cached in memory.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._scans: dict[str, DataFrame] = {}

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        if name not in self._scans:
            self._scans[name] = scan_table(self.spark, self.root, name)
        df = self._scans[name]
        return df.select(*columns) if columns else df

    @property
    def tracks(self) -> DataFrame:
        return self.read("tracks")

    @property
    def users(self) -> DataFrame:
        return self.read("users_raw", USERS_COLUMNS)

    @property
    def billing(self) -> DataFrame:
        return self.read("billing_customers")

    @property
    def web_action(self) -> DataFrame:
        return self.read("web_action")

    @property
    def web_step(self) -> DataFrame:
        return self.read("web_step")

    @property
    def ios(self) -> DataFrame:
        return self.read("ios_subscribe")

    @property
    def android(self) -> DataFrame:
        return self.read("android_subscribe")

    @property
    def subscriptions(self) -> DataFrame:
        return self.read("subscriptions")

    @property
    def signups(self) -> DataFrame:
        return self.read("user_signup_ip", SIGNUP_COLUMNS)

    @property
    def ip_blocks(self) -> DataFrame:
        return self.read("ip_blocks")

    @property
    def zip_source(self) -> DataFrame:
        return self.read("zip_source")

    @property
    def metro_cities(self) -> DataFrame:
        return self.read("metro_cities", CITY_COLUMNS)
