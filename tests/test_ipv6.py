"""IPv6 notation and block lookup against Python's ipaddress module."""

from __future__ import annotations

import ipaddress
import random
from collections import defaultdict

from pyspark.sql import functions as F

from georeach.functions.ipv6 import cidr6_length, ipv6_hex, mapped_ipv4, prefix_of
from georeach.operators.ipv6_join import in_ipv6_blocks
from georeach.plans import locations

from conftest import data_dir, duckdb_rows
from georeach.plans.locations_sql import _WITH_ALL

ODD = [
    None, "", ":", "::", "::1", "1::", "2001:DB8::1", "2001:db8:0:0::1", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4::5:6:7:8",
    "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "1::2::3", ":::", "1:::2", ":1::2", "12345::", "g::1", " ::1", "::1 ", "::1\n", "fe80::1%eth0", "1.2.3.4",
    "::ffff:1.2.3.4", "::FFFF:102:304", "::1.2.3.4", "::ffff:1.2.3.256", "::ffff:01.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "::1.2.3", "1.2.3.4::", "::1:",
]


def as_address(text):
    try:
        return ipaddress.IPv6Address(text) if text is not None and "%" not in text else None
    except ValueError:
        return None


def as_network(text):
    try:
        return ipaddress.IPv6Network(text, strict=False)
    except ValueError:
        return None


def test_notation_equals_ipaddress(spark):
    rng = random.Random(6)
    texts = ODD + [str(ipaddress.IPv6Address(rng.getrandbits(128) & rng.getrandbits(128) & ~(0xFFFFFFFF << rng.choice([0, 16, 64])))) for _ in range(200)]
    frame = spark.createDataFrame([(t,) for t in texts], "ip string").withColumn("digits", ipv6_hex("ip"))
    for r in frame.select("*", mapped_ipv4("digits").alias("v4"), prefix_of("digits", 45).alias("cut")).collect():
        a = as_address(r.ip)
        assert r.digits == (a and f"{int(a):032x}"), r.ip
        assert r.v4 == (a and a.ipv4_mapped and int(a.ipv4_mapped)), r.ip
        assert r.cut == (a and f"{int(a) >> 83 << 83:032x}"), r.ip
    lengths = {"::/0": 0, "::/128": 128, "::/129": None, "::/144": None, "::/04": None, "1::g/44": None, "2001:db8:1a0::5/44": 44, "::": None, "::/": None, "/44": None, "1.2.3.4/24": None, None: None}
    got = spark.createDataFrame([(n,) for n in lengths], "network string").select("network", cidr6_length("network").alias("bits")).collect()
    assert {r.network: r.bits for r in got} == lengths


def test_addresses_lie_in_the_blocks_of_equal_prefix(spark):
    rng = random.Random(7)
    networks = ["::/0", "2001:DB8::/33", "2001:db8:8000::5/33", "2001:db8::/46", "2001:db8:0:0::/127", "2001:db8::3/128", "2001:db8::/144"]
    addresses = [f"2001:db8:{rng.choice(['0', '3', '4', '8000'])}::{rng.randint(0, 4)}" for _ in range(40)] + ["::"]
    want = sorted((a, n) for a in set(addresses) for n in networks if as_network(n) and as_address(a) in as_network(n))
    frame = spark.createDataFrame([(a,) for a in set(addresses)], "ip string").withColumn("digits", ipv6_hex("ip"))
    blocks = spark.createDataFrame([(n, n) for n in networks], "network string, name string")
    assert sorted((r.ip, r.name) for r in in_ipv6_blocks(frame, blocks, block_cols=("name",)).collect()) == want
    assert in_ipv6_blocks(frame, blocks.where("name = ''"), block_cols=("name",)).count() == 0


def test_members_that_only_ipv6_finds(spark):
    root = data_dir("odd")
    rows = lambda query: duckdb_rows(root, _WITH_ALL + query)
    seen = set(rows(" SELECT user_id, ip FROM members JOIN (SELECT user_id, ip FROM resolved UNION SELECT user_id, ip FROM purchases) USING (user_id) WHERE ip LIKE '%:%'"))
    outside = set(rows(" SELECT area, user_id FROM audience_any"))
    areas = defaultdict(set)
    for area, zipcode in rows(" SELECT DISTINCT area, postal_code FROM metro"):
        areas[zipcode].add(area)
    v6 = [(as_network(n), areas[z]) for n, z in duckdb_rows_v6(root) if as_network(n) and z in areas]
    v4 = [(ipaddress.ip_network(n, strict=False), areas[z]) for n, z in rows(" SELECT network, postal_code FROM ip_location WHERE network_start_integer IS NOT NULL") if z in areas]
    where = {}
    for _, ip in seen:
        a = as_address(ip)
        if a:
            there = v4 if a.ipv4_mapped else v6
            where[ip] = a, {area for network, found in there if (a.ipv4_mapped or a) in network for area in found}
    want = defaultdict(set)
    for user, ip in seen:
        for area in where.get(ip, (None, ()))[1]:
            if (area, user) not in outside:
                want[area, user].add(where[ip][0])
    got = {(r.area, r.user_id): r.addresses for r in locations.ipv6_audience_gain(spark, root).select("area", "user_id", F.col("addresses")).collect()}
    assert want and got == {k: len(v) for k, v in want.items()}


def duckdb_rows_v6(root):
    return duckdb_rows(root, f"SELECT network, postal_code FROM read_parquet('{root}/ip_blocks_v6.parquet')")
