"""The IP block table: CIDR expansion, validation and region selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ip import cidr_last, cidr_start, has_host_bits, is_valid_cidr, long_to_ipv4
from .range_join import LAST, START, geolocate

# Column order of the typed range table every geolocation join uses.
IP_LOCATION_COLUMNS = (
    "network",
    "network_start_ip",
    "network_last_ip",
    "network_start_integer",
    "network_last_integer",
    "geoname_id",
    "registered_country_geoname_id",
    "represented_country_geoname_id",
    "is_anonymous_proxy",
    "is_satellite_provider",
    "postal_code",
    "latitude",
    "longitude",
    "accuracy_radius",
)

IP_LOCATION_TYPES = {
    "network": "string",
    "network_start_ip": "string",
    "network_last_ip": "string",
    "network_start_integer": "bigint",
    "network_last_integer": "bigint",
    "geoname_id": "bigint",
    "registered_country_geoname_id": "bigint",
    "represented_country_geoname_id": "bigint",
    "is_anonymous_proxy": "boolean",
    "is_satellite_provider": "boolean",
    "postal_code": "string",
    "latitude": "double",
    "longitude": "double",
    "accuracy_radius": "bigint",
}


def expand_cidr_blocks(blocks: DataFrame, network: str = "network") -> DataFrame:
    """Add each block's first and last address, as integers and as text.

    Host bits are masked (`1.28.125.5/24` covers `1.28.125.0` to
    `1.28.125.255`); an invalid network keeps its row with NULL bounds.
    """
    start = cidr_start(network)
    last = cidr_last(network)
    return (
        blocks.withColumn(START, start)
        .withColumn(LAST, last)
        .withColumn("network_start_ip", long_to_ipv4(F.col(START)))
        .withColumn("network_last_ip", long_to_ipv4(F.col(LAST)))
    )


def ip_location(blocks: DataFrame) -> DataFrame:
    """The typed 14-column range table, one row per input block, attributes unchanged."""
    expanded = expand_cidr_blocks(blocks)
    return expanded.select(*[F.col(c).cast(t).alias(c) for c, t in IP_LOCATION_TYPES.items()])


def blocks_in_region(blocks: DataFrame, zipcodes: DataFrame, postal_col: str = "postal_code") -> DataFrame:
    """Blocks whose ZIP is in the region's lookup; a ZIP listed twice keeps a block once.

    The lookup is bounded by the national ZIP list; Spark broadcasts it when
    its measured size is under the broadcast threshold, so the block table
    is filtered where it lies, and shuffles both sides otherwise.
    """
    zips = zipcodes.select(F.col(postal_col).alias("postal_code")).where(F.col("postal_code").isNotNull())
    return blocks.join(zips, "postal_code", "left_semi")


def block_problems(ip_loc: DataFrame) -> DataFrame:
    """One row per (network, problem): 'invalid', 'host_bits' or 'overlap'.

    A row may carry both 'host_bits' and 'overlap'; clean rows are absent.
    """
    invalid = ip_loc.where(~is_valid_cidr("network")).select("network", F.lit("invalid").alias("problem"))
    host = ip_loc.where(has_host_bits("network")).select("network", F.lit("host_bits").alias("problem"))
    overlap = overlapping_rows(ip_loc).select("network", F.lit("overlap").alias("problem"))
    return invalid.unionByName(host).unionByName(overlap).distinct()


def overlapping_rows(ip_loc: DataFrame) -> DataFrame:
    """Valid blocks whose range shares an address with another valid block."""
    pairs = overlap_pairs(ip_loc)
    a = pairs.select(F.col("network_a").alias("network"))
    b = pairs.select(F.col("network_b").alias("network"))
    return a.unionByName(b).distinct()


def overlap_pairs(ip_loc: DataFrame) -> DataFrame:
    """Every unordered pair of distinct valid blocks whose ranges share an address.

    If two ranges overlap, the later-starting one begins inside the other, so
    the pairs are exactly the range-join matches of each block's first address
    against the other blocks. `network_a` is the block that sorts first by
    start, then larger range, then network text; `network_b` the other.
    """
    valid = ip_loc.where(F.col(START).isNotNull() & F.col(LAST).isNotNull())
    points = valid.select(
        F.col("network").alias("network_b"),
        F.col(START).alias("start_b"),
        F.col(LAST).alias("last_b"),
        F.col("postal_code").alias("postal_b"),
    )
    others = valid.select(
        F.col("network").alias("network_a"),
        F.col("postal_code").alias("postal_a"),
        F.col(START),
        F.col(LAST),
    )
    matched = geolocate(points, others, ip_col="start_b", block_cols=["network_a", "postal_a"])
    a_first = (F.col(START) < F.col("start_b")) | (
        (F.col(START) == F.col("start_b"))
        & ((F.col(LAST) > F.col("last_b")) | ((F.col(LAST) == F.col("last_b")) & (F.col("network_a") < F.col("network_b"))))
    )
    return matched.where(a_first).select("network_a", "network_b", "postal_a", "postal_b")


# Leading bits that part the address space where covered addresses are counted; wider blocks are cut.
COVER_BITS = 12


def covered_addresses(ranges: DataFrame, group: str) -> DataFrame:
    """(group, addresses): how many addresses the blocks of each group cover, each once even where blocks overlap."""
    low = 32 - COVER_BITS
    part = F.explode(F.sequence(F.shiftright("network_start_integer", low), F.shiftright("network_last_integer", low)))
    cut = ranges.withColumn("_part", part).select(
        group,
        "_part",
        F.greatest("network_start_integer", F.shiftleft("_part", low)).alias("start"),
        F.least("network_last_integer", F.shiftleft(F.col("_part") + 1, low) - 1).alias("last"),
    ).distinct()
    earlier = Window.partitionBy(group, "_part").orderBy("start", "last").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("last") - F.greatest(F.col("start") - 1, F.coalesce(F.max("last").over(earlier), F.lit(-1)))
    return cut.select(group, F.greatest(new, F.lit(0)).alias("new")).groupBy(group).agg(F.sum("new").alias("addresses"))
