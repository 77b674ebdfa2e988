"""Locating IPv6 addresses in CIDR blocks.

An address lies in a block if their first bits are equal, as many as the
block's prefix has. So each address is looked up once for every prefix length
that occurs, cut to that length: an equality join over 128 bits, without ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ipv6 import cidr6_length, ipv6_hex, mapped_ipv4, prefix_of
from .range_join import geolocate


def in_ipv6_blocks(addresses: DataFrame, blocks: DataFrame, digits: str = "digits", block_cols: tuple[str, ...] = ("postal_code",)) -> DataFrame:
    """Pair each row of `addresses` with every block around its address; both may be written in any notation.

    Host bits of a network are ignored, and invalid networks match nothing. At
    most 129 prefix lengths reach the driver.
    """
    valid = blocks.withColumn("_bits", cidr6_length("network")).where(F.col("_bits").isNotNull())
    lengths = sorted(r["_bits"] for r in valid.select("_bits").distinct().collect())
    keyed = valid.select(prefix_of(ipv6_hex(F.substring_index("network", "/", 1)), F.col("_bits")).alias("_prefix"), "_bits", *block_cols)
    cut = [F.struct(F.lit(n).alias("_bits"), prefix_of(digits, n).alias("_prefix")) for n in lengths]
    looked_up = addresses.select("*", F.inline(F.array(*cut) if cut else F.array().cast("array<struct<_bits:int,_prefix:string>>")))
    return looked_up.join(keyed, ["_bits", "_prefix"]).drop("_bits", "_prefix")


def ipv6_audience(addresses: DataFrame, region_v4: DataFrame, blocks_v6: DataFrame, zips_by_area: DataFrame) -> DataFrame:
    """(area, user_id, addresses): how many distinct IPv6 addresses of a user lie in blocks of each area.

    `addresses` holds (user_id, ip). Mapped IPv4 addresses are looked up in the
    IPv4 blocks of the areas.
    """
    users = addresses.where(F.col("ip").contains(":")).select("user_id", ipv6_hex("ip").alias("digits")).where(F.col("digits").isNotNull()).distinct()
    mapped = users.withColumn("ipv4", mapped_ipv4("digits"))
    lookup = zips_by_area.select("area", "postal_code").distinct()
    by_v6 = in_ipv6_blocks(mapped.where(F.col("ipv4").isNull()).drop("ipv4"), blocks_v6).join(lookup, "postal_code")
    by_v4 = geolocate(mapped, region_v4, block_cols=["area"])
    found = by_v6.select("area", "user_id", "digits").unionByName(by_v4.select("area", "user_id", "digits")).distinct()
    return found.groupBy("area", "user_id").agg(F.count(F.lit(1)).alias("addresses"))
