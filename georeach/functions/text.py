"""String clean-up for postal codes and URL query parameters, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_postal_code(code: Column | str, width: int = 5) -> Column:
    """Left-pad with zeros to `width` when shorter; longer or equal text stays as written.

    Numeric spreadsheet exports drop leading zeros (`6024` for `06024`).
    A bare `lpad` would also cut longer values such as `10001-1234`, so the
    padding applies only to short codes.
    """
    z = _col(code)
    return F.when(F.length(z) < width, F.lpad(z, width, "0")).otherwise(z)


def pad_four_digit_postal_code(code: Column | str) -> Column:
    """The narrow repair: strip leading zeros as a numeric import would, then
    pad only four-character codes, so `501` stays `501`."""
    z = F.regexp_replace(_col(code), r"^0+(?=.)", "")
    return F.when(F.length(z) == 4, F.concat(F.lit("0"), z)).otherwise(z)


def billing_postal_code(code: Column | str) -> Column:
    """Billing address ZIP as a five-digit label: cut at the first '-', then pad."""
    return pad_postal_code(F.substring_index(_col(code), "-", 1))


def url_param_pattern(param: str) -> str:
    """Regex whose group 1 is the raw value of the first `param` in the query string.

    The key must follow `?` or `&` exactly (so `xuserEmail` does not count) and
    must come before any `#`. Spark's URL parser rejects URLs that contain raw
    double quotes, which real clickstream URLs do, so a pattern is used instead.
    """
    return r"^[^?#]*\?(?:[^#]*?&)??" + param + r"=([^&#]*)"


def url_param_present(url: Column | str, param: str) -> Column:
    return F.coalesce(_col(url).rlike(url_param_pattern(param)), F.lit(False))


def url_param_raw(url: Column | str, param: str) -> Column:
    """The undecoded value of the first occurrence, NULL when the key is absent."""
    u = _col(url)
    return F.when(u.rlike(url_param_pattern(param)), F.regexp_extract(u, url_param_pattern(param), 1))


def url_param_decoded(url: Column | str, param: str) -> Column:
    """Percent-decoded (UTF-8) value with '+' kept; NULL if absent or undecodable."""
    raw = url_param_raw(url, param)
    return F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def url_param_email(url: Column | str, param: str = "userEmail") -> Column:
    """Email carried in a page URL: decoded, surrounding double quotes removed.

    Missing, empty or undecodable values give NULL.
    """
    stripped = F.btrim(url_param_decoded(url, param), F.lit('"'))
    return F.when(stripped != "", stripped)


def inbox(email: Column | str) -> Column:
    """The mailbox that an address names: white space around it dropped, A-Z lowered; NULL if nothing is left."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    name = F.btrim(F.translate(_col(email), upper, lower), F.lit(" \t\r\n"))
    return F.when(name != "", name)
