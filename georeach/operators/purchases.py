"""Successful membership purchases from the web, signup-flow and app feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ip import ipv4_to_long
from ..functions.text import url_param_email
from .identity import billing_identities, drop_unidentified, resolve_user_ids
from .sets import distinct_rows, union_sources

PURCHASE_COLUMNS = ("user_id", "timestamp", "ip", "ipv4")
USER_PURCHASE_COLUMNS = ("user_id", "email", "timestamp", "ip", "ipv4")

PURCHASE_SUCCESS = "payment.PURCHASE_PLAN_SUCCESS"
RERENDER_PATH = "/render2"
CONFIRMATION_STEP = "confirmation"
APP_SUCCESS = "success"
URL_EMAIL_PARAM = "userEmail"


def _as_purchases(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(
        "user_id",
        "timestamp",
        F.col("context_ip").alias("ip"),
        ipv4_to_long("context_ip").alias("ipv4"),
        *keep,
    )


def web_action_filter() -> F.Column:
    """Successful plan purchases, excluding re-renders; a NULL path fails too."""
    return (F.col("type") == PURCHASE_SUCCESS) & F.col("path").isNotNull() & (F.col("path") != RERENDER_PATH)


def web_step_filter() -> F.Column:
    """Confirmation steps that carry no user id of their own."""
    return (F.col("step") == CONFIRMATION_STEP) & F.col("user_id").isNull()


def app_filter() -> F.Column:
    return F.col("status") == APP_SUCCESS


def web_action_purchases(actions: DataFrame, identities: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Web checkout successes; the billing email fills a missing user id."""
    rows = actions.where(web_action_filter()).select("user_id", "timestamp", "context_ip", "email", *keep)
    return _as_purchases(resolve_user_ids(rows, identities, "email"), keep)


def web_confirmation_purchases(steps: DataFrame, identities: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Signup-flow confirmations, identified by the email inside the page URL.

    The own-id test comes before identity recovery, so a step that already
    has a user id is not a purchase of this channel.
    """
    rows = steps.where(web_step_filter()).select(
        "user_id", "timestamp", "context_ip", url_param_email("context_page_url", URL_EMAIL_PARAM).alias("url_email"), *keep
    )
    return _as_purchases(resolve_user_ids(rows, identities, "url_email"), keep)


def mobile_purchases(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """App store subscriptions with status 'success'; no identity recovery."""
    return _as_purchases(feed.where(app_filter()), keep)


def purchase_sources(
    actions: DataFrame, steps: DataFrame, mobile_feeds: Sequence[DataFrame], billing: DataFrame
) -> DataFrame:
    """Bag union of every channel's purchases as (user_id, timestamp, ip, ipv4)."""
    ids = billing_identities(billing)
    parts = [web_action_purchases(actions, ids), web_confirmation_purchases(steps, ids)]
    parts += [mobile_purchases(f) for f in mobile_feeds]
    return union_sources(parts)


def attach_email(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Add the account email; unknown users keep NULL."""
    return purchases.join(users.select("user_id", "email"), "user_id", "left")


def user_purchase_ip(
    actions: DataFrame, steps: DataFrame, mobile_feeds: Sequence[DataFrame], billing: DataFrame, users: DataFrame
) -> DataFrame:
    """Distinct successful purchases of identified users, with address and account email."""
    known = drop_unidentified(purchase_sources(actions, steps, mobile_feeds, billing))
    return distinct_rows(attach_email(known, users).select(*USER_PURCHASE_COLUMNS))


def purchase_candidates(actions: DataFrame, steps: DataFrame, mobile_feeds: Sequence[DataFrame]) -> DataFrame:
    """Rows of every channel that pass its filter, before identity recovery.

    One shape for all feeds, (user_id, timestamp, context_ip, lookup_email),
    so streams of the four feeds can be unioned: `lookup_email` is the
    checkout email, the email inside the confirmation URL, or NULL for the
    app stores, which recover no identity.
    """
    parts = [
        actions.where(web_action_filter()).select("user_id", "timestamp", "context_ip", F.col("email").alias("lookup_email")),
        steps.where(web_step_filter()).select(
            "user_id", "timestamp", "context_ip", url_param_email("context_page_url", URL_EMAIL_PARAM).alias("lookup_email")
        ),
    ]
    parts += [
        f.where(app_filter()).select("user_id", "timestamp", "context_ip", F.lit(None).cast("string").alias("lookup_email"))
        for f in mobile_feeds
    ]
    return union_sources(parts)


def resolve_purchases(candidates: DataFrame, billing: DataFrame, users: DataFrame) -> DataFrame:
    """Identified purchase rows with address and account email, not de-duplicated."""
    resolved = resolve_user_ids(candidates, billing_identities(billing), "lookup_email")
    known = _as_purchases(resolved).where(F.col("user_id").isNotNull())
    return attach_email(known, users).select(*USER_PURCHASE_COLUMNS)


def with_url_param(events: DataFrame, url_col: str = "context_page_url", param: str = URL_EMAIL_PARAM, out: str = "url_email") -> DataFrame:
    """Adds the decoded, quote-stripped value of a URL query parameter (NULL when absent)."""
    return events.withColumn(out, url_param_email(url_col, param))
