"""IPv4 text and CIDR arithmetic as native Spark column expressions.

Everything here is a pure `Column -> Column` function built from Spark's
built-in string and bit functions, so it stays inside whole-stage codegen and
never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal octet 0-255 written without leading zeros.
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
# A whole dotted quad and nothing else; \z (not $) so a trailing newline fails.
IPV4_PATTERN = rf"\A{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}\z"
# Prefix length 0-32 without leading zeros.
PREFIX = r"(?:3[0-2]|[12][0-9]|[0-9])"
CIDR_PATTERN = rf"\A{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}/{PREFIX}\z"

ADDRESS_SPACE = 1 << 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quad_to_long(text: Column) -> Column:
    parts = F.split(text, r"\.")
    value = F.lit(0).cast("long")
    for i in range(4):
        value = F.shiftleft(value, 8) + F.get(parts, i).cast("long")
    return value


def is_ipv4(text: Column | str) -> Column:
    """True when the text is exactly four decimal octets 0-255 without leading zeros."""
    t = _col(text)
    return F.coalesce(t.rlike(IPV4_PATTERN), F.lit(False))


def ipv4_to_long(text: Column | str) -> Column:
    """The address as an unsigned 32-bit integer in a long; NULL unless `is_ipv4`.

    `192.0.2.0` becomes 3221225984. IPv6, white space, leading zeros and any
    other text give NULL, so the row can stay while the join key is missing.
    """
    t = _col(text)
    return F.when(t.rlike(IPV4_PATTERN), _quad_to_long(t)).cast("long")


def long_to_ipv4(value: Column | str) -> Column:
    """Dotted-quad text of an integer address, without leading zeros."""
    v = _col(value).cast("long")
    octets = [F.shiftright(v, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]
    return F.when(v.isNotNull(), F.concat_ws(".", *octets))


def is_valid_cidr(network: Column | str) -> Column:
    """True when the text is `a.b.c.d/len` with octets 0-255 and len 0-32."""
    n = _col(network)
    return F.coalesce(n.rlike(CIDR_PATTERN), F.lit(False))


def cidr_prefix_length(network: Column | str) -> Column:
    n = _col(network)
    return F.when(n.rlike(CIDR_PATTERN), F.substring_index(n, "/", -1).cast("long"))


def cidr_address(network: Column | str) -> Column:
    """The address part of a valid CIDR as an integer, host bits included."""
    n = _col(network)
    return F.when(n.rlike(CIDR_PATTERN), _quad_to_long(F.substring_index(n, "/", 1)))


def cidr_size(network: Column | str) -> Column:
    """Number of addresses of a valid block, 2 ** (32 - len); exact in a double."""
    return F.pow(F.lit(2.0), F.lit(32) - cidr_prefix_length(network)).cast("long")


def cidr_start(network: Column | str) -> Column:
    """First address of a valid block: the address with the host bits cleared."""
    size = cidr_size(network)
    return (cidr_address(network) - F.pmod(cidr_address(network), size)).cast("long")


def cidr_last(network: Column | str) -> Column:
    """Last address of a valid block, inclusive."""
    return (cidr_start(network) + cidr_size(network) - 1).cast("long")


def has_host_bits(network: Column | str) -> Column:
    """True for a valid block whose address has bits set below the prefix."""
    return F.when(is_valid_cidr(network), cidr_address(network) != cidr_start(network))
