"""IPv6 text as native Spark column expressions.

An address becomes its 32 hex digits, so that all notations of one address are
equal and text order is address order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .ip import OCTET

_GROUPS = r"[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*"
_PATTERN = rf"\A(?:{_GROUPS})?(?:::(?:{_GROUPS})?)?\z"  # at most one "::"
_QUAD = rf"(?<=:){OCTET}(?:\.{OCTET}){{3}}\z"
_MAPPED = "0" * 20 + "ffff"
HEX_DIGITS = 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _without_quad(text: Column) -> Column:
    """The address with a dotted quad at its end written as two groups."""

    def regrouped(quad: Column) -> Column:
        pair = lambda i: F.format_string("%02x%02x", *[F.get(F.split(quad, r"\."), F.lit(i + j)).cast("int") for j in (0, 1)])
        return F.concat(F.substring(text, F.lit(1), F.length(text) - F.length(quad)), pair(0), F.lit(":"), pair(2))

    return F.when(text.contains("."), _once(F.regexp_extract(text, _QUAD, 0), lambda quad: F.when(quad != "", regrouped(quad)))).otherwise(text)


def _expanded(text: Column) -> Column:
    """The digits of a well-formed address; NULL if it has too few or too many groups."""
    groups = lambda side: F.transform(F.filter(F.split(side, ":"), lambda g: g != ""), lambda g: F.lpad(g, 4, "0"))
    sides = F.transform(F.split(text, "::"), lambda side: F.array_join(groups(side), ""))
    # "::" stands for one or more groups of zeros.
    return _once(
        sides,
        lambda s: F.when(F.size(s) == 1, F.when(F.length(s[0]) == HEX_DIGITS, s[0])).otherwise(
            F.when(F.length(s[0]) + F.length(s[1]) < HEX_DIGITS, F.concat(F.rpad(s[0], HEX_DIGITS - F.length(s[1]), F.lit("0")), s[1]))
        ),
    )


def ipv6_hex(text: Column | str) -> Column:
    """The 32 lower-case hex digits of an IPv6 address; NULL for any other text, white space and zones included.

    The last 32 bits may be written as a dotted quad.
    """
    t = _col(text)
    return F.when(t.contains(":"), _once(_without_quad(F.lower(t)), lambda plain: F.when(plain.rlike(_PATTERN), _expanded(plain))))


def mapped_ipv4(digits: Column | str) -> Column:
    """The IPv4 address, as an integer, that an address like ::ffff:192.0.2.1 stands for; else NULL."""
    d = _col(digits)
    return F.when(d.startswith(_MAPPED), F.conv(F.substring(d, 25, 8), 16, 10).cast("long"))


def prefix_of(digits: Column | str, bits: Column | int) -> Column:
    """The digits with all bits after the first `bits` cleared."""
    d, n = _col(digits), F.lit(bits) if isinstance(bits, int) else bits
    whole = F.floor(n / 4).cast("int")
    spare = F.lit(4) - n % 4  # bits to clear in the digit that the prefix cuts
    digit = F.conv(F.substring(d, whole + 1, F.lit(1)), 16, 10).cast("int")
    cut = F.lower(F.hex(digit - F.pmod(digit, F.pow(F.lit(2), spare).cast("int"))))
    head = F.concat(F.substring(d, F.lit(1), whole), F.when(n % 4 == 0, F.lit("")).otherwise(cut))
    return F.when(d.isNotNull(), F.rpad(head, HEX_DIGITS, "0"))


def cidr6_length(network: Column | str) -> Column:
    """The prefix length of `address/len` with a valid address and length; else NULL."""
    n = _col(network)
    length = F.regexp_extract(n, r"\A[^/]*/(0|[1-9][0-9]{0,2})\z", 1)
    bits = F.when(length != "", length).cast("int")
    return F.when((bits <= 128) & ipv6_hex(F.substring_index(n, "/", 1)).isNotNull(), bits)
