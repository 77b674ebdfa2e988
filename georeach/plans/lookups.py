"""The scheduled refresh of the tables that locating jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import blocks, regions
from ..operators.range_join import START
from ..sources.files import read_zip_source
from ..sources.publish import new_run_id, publish_tables, stage_table


def refresh_location_tables(spark: SparkSession, zip_csv: str, ip_blocks: DataFrame, metro_cities: DataFrame, run_id: str | None = None) -> DataFrame:
    """Rebuild the range table and all region lookups, and publish them at one instant.

    The national ZIP list comes from the CSV at `zip_csv`, every value as text.
    `ip_location`, `region_zipcodes` and `regions` go live only once all three are
    complete; jobs read them with `published_locations=True` and so parse no
    networks. Returns what is live, see `region_coverage`.
    """
    run = run_id or new_run_id()
    tables = {
        "ip_location": blocks.ip_location(ip_blocks),
        "region_zipcodes": regions.region_zipcodes(read_zip_source(spark, zip_csv), metro_cities),
        "regions": regions.areas(metro_cities),
    }
    publish_tables(spark, {name: stage_table(df, name, run) for name, df in tables.items()}, "location_tables")
    return region_coverage(spark.table("regions"), spark.table("region_zipcodes"), spark.table("ip_location"))


def region_coverage(areas: DataFrame, zipcodes: DataFrame, ip_location: DataFrame) -> DataFrame:
    """(area, postal_codes, blocks, addresses) of every region; addresses in several blocks count once."""
    lookup = zipcodes.select("area", "postal_code").distinct()
    located = ip_location.where(F.col(START).isNotNull()).join(lookup, "postal_code")
    codes = lookup.groupBy("area").agg(F.count("postal_code").alias("postal_codes"))
    sizes = located.groupBy("area").agg(F.count(F.lit(1)).alias("blocks"))
    report = areas.join(codes, "area", "left").join(sizes, "area", "left").join(blocks.covered_addresses(located, "area"), "area", "left")
    return report.fillna(0).select("area", "postal_codes", "blocks", "addresses")
