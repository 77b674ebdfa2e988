"""Tying anonymous events to accounts through email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import inbox, url_param_email

_MATCH = "_matched_user_id"
_KEY = "_identity_email"


def billing_identities(billing: DataFrame) -> DataFrame:
    """Distinct (email, user_id) pairs of the payment processor's customers.

    `metadata_id` carries the account's user_id. Pairs with a NULL email can
    never match an event and are left out.
    """
    return (
        billing.select("email", F.col("metadata_id").alias("user_id"))
        .where(F.col("email").isNotNull())
        .distinct()
    )


def account_identities(users: DataFrame) -> DataFrame:
    """(email, user_id) of accounts with an email."""
    return users.select("email", "user_id").where(F.col("email").isNotNull())


def resolve_user_ids(events: DataFrame, identities: DataFrame, email_col: str, id_col: str = "user_id") -> DataFrame:
    """Fill a missing user id from the identity whose email equals `email_col`.

    Each event pairs with every identity of its email (an email shared by two
    accounts gives two rows, even when the event has its own id) or is kept
    once when nothing matches. The event's own id wins; the matched id fills
    a gap. Emails compare exactly, case and white space included.

    Events with a NULL email cannot match, so they bypass the join: in a
    shuffled outer join all NULL keys would land in one task.
    """
    ids = identities.select(F.col("email").alias(_KEY), F.col("user_id").alias(_MATCH)).where(F.col(_KEY).isNotNull())
    with_email = events.where(F.col(email_col).isNotNull())
    without_email = events.where(F.col(email_col).isNull())
    joined = with_email.join(ids, with_email[email_col] == ids[_KEY], "left")
    resolved = joined.withColumn(id_col, F.coalesce(F.col(id_col), F.col(_MATCH))).drop(_KEY, _MATCH)
    return resolved.unionByName(without_email)


def drop_unidentified(df: DataFrame, column: str = "user_id") -> DataFrame:
    """Rows whose id (or email) column is not NULL."""
    return df.where(F.col(column).isNotNull())


def resolve_user_ids_from_url(
    events: DataFrame, identities: DataFrame, url_col: str, param: str = "userEmail", id_col: str = "user_id"
) -> DataFrame:
    """Fill a missing user id from the identity whose email is the URL's `param` value."""
    with_key = events.withColumn("_url_email", url_param_email(url_col, param))
    return resolve_user_ids(with_key, identities, "_url_email", id_col).drop("_url_email")


def recovered_by_inbox(messages: DataFrame, exact: DataFrame, identities: DataFrame) -> DataFrame:
    """(feed, message_id, user_id): users whose email differs from a message's only in case or surrounding space.

    `messages` has feed, message_id and email. Those whose email is one of
    `exact` are identified already and left out, as are messages without an email.
    """
    unknown = messages.where(inbox("email").isNotNull()).distinct().join(exact.select("email").distinct(), "email", "left_anti")
    known = identities.where(F.col("user_id").isNotNull()).select(inbox("email").alias("inbox"), "user_id").where(F.col("inbox").isNotNull()).distinct()
    return unknown.withColumn("inbox", inbox("email")).join(known, "inbox").select("feed", "message_id", "user_id").distinct()
