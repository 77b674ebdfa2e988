"""Properties of the column arithmetic and the range join, checked against
Python's ipaddress module and a brute-force join over generated inputs."""

from __future__ import annotations

import ipaddress

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from georeach.functions.ip import cidr_last, cidr_start, has_host_bits, ipv4_to_long, is_valid_cidr, long_to_ipv4
from georeach.operators.range_join import LAST, START, geolocate

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

octet_text = st.one_of(st.integers(0, 255).map(str), st.sampled_from(["00", "01", "256", "999", "-1", "", " 1", "1 ", "a"]))
addr_text = st.one_of(
    st.integers(0, 2**32 - 1).map(lambda n: str(ipaddress.IPv4Address(n))),
    st.lists(octet_text, min_size=3, max_size=5).map(".".join),
    st.sampled_from(["::1", "2001:db8::1", "1.2.3.4\n", "1.2.3.4 ", None]),
)


def _expected_ipv4(text):
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4 or not all(p.isdigit() and p.isascii() and (p == "0" or not p.startswith("0")) for p in parts):
        return None
    if any(int(p) > 255 for p in parts):
        return None
    return int(ipaddress.IPv4Address(text))


@SETTINGS
@given(st.lists(addr_text, min_size=1, max_size=30))
def test_ipv4_to_long_agrees_with_ipaddress(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long("ip")).collect()]
    assert got == [_expected_ipv4(t) for t in texts]
    back = [r[0] for r in df.select(long_to_ipv4(ipv4_to_long("ip"))).collect()]
    assert back == [None if _expected_ipv4(t) is None else str(ipaddress.IPv4Address(_expected_ipv4(t))) for t in texts]


cidr_text = st.tuples(st.integers(0, 2**32 - 1), st.integers(0, 32)).map(
    lambda t: f"{ipaddress.IPv4Address(t[0])}/{t[1]}"
) | st.sampled_from(["1.2.3.4/33", "1.2.3/24", "1.2.3.4/024", "1.2.3.4", "01.2.3.4/8", None])


@SETTINGS
@given(st.lists(cidr_text, min_size=1, max_size=30))
def test_cidr_bounds_agree_with_ipaddress(spark, nets):
    df = spark.createDataFrame([(n,) for n in nets], "network string")
    rows = df.select(is_valid_cidr("network"), cidr_start("network"), cidr_last("network"), has_host_bits("network")).collect()
    for net, (valid, start, last, host) in zip(nets, rows):
        try:
            addr, plen = net.split("/")
            ok = _expected_ipv4(addr) is not None and plen.isdigit() and (plen == "0" or not plen.startswith("0")) and int(plen) <= 32
        except (AttributeError, ValueError):
            ok = False
        assert valid == ok
        if ok:
            n = ipaddress.IPv4Network(net, strict=False)
            assert (start, last) == (int(n.network_address), int(n.broadcast_address))
            assert host == (int(ipaddress.IPv4Address(addr)) != int(n.network_address))
        else:
            assert start is None and last is None


block = st.tuples(st.integers(0, 2**32 - 1), st.integers(0, 2**20)).map(lambda t: (t[0], min(t[0] + t[1], 2**32 - 1)))


@SETTINGS
@given(
    st.lists(block, min_size=1, max_size=12),
    st.lists(st.one_of(st.integers(0, 2**32 - 1), st.none()), min_size=1, max_size=25),
    st.sampled_from([0, 4, 12, 20, 32]),
)
def test_bucketed_range_join_equals_bare_join(spark, blocks, addrs, shift):
    # Addresses near block edges make the inclusive bounds matter.
    addrs = addrs + [b[0] for b in blocks] + [b[1] for b in blocks] + [b[1] + 1 for b in blocks if b[1] < 2**32 - 1]
    b = spark.createDataFrame([(f"n{i}", s, e) for i, (s, e) in enumerate(blocks)], f"network string, {START} long, {LAST} long")
    a = spark.createDataFrame([(i, v) for i, v in enumerate(addrs)], "row long, ipv4 long")
    got = sorted(tuple(r) for r in geolocate(a, b, block_cols=["network"], shift=shift).select("row", "network").collect())
    want = sorted((i, f"n{j}") for i, v in enumerate(addrs) for j, (s, e) in enumerate(blocks) if v is not None and s <= v <= e)
    assert got == want
    left = geolocate(a, b, block_cols=["network"], how="left", shift=shift).where(F.col("network").isNull()).select("row")
    matched = {i for i, _ in want}
    assert sorted(r[0] for r in left.collect()) == [i for i in range(len(addrs)) if i not in matched]
