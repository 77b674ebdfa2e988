"""Which rows belong to deleted accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deleted_accounts(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ids of deleted accounts, and the emails that belong to deleted accounts alone."""
    is_deleted = F.coalesce(F.col("status") == "deleted", F.lit(False))
    gone, remaining = users.where(is_deleted), users.where(~is_deleted)
    emails = gone.where(F.col("email").isNotNull()).select(F.col("email").alias("_email")).distinct()
    return gone.select(F.col("user_id").alias("_id")).distinct(), emails.join(remaining.select(F.col("email").alias("_email")), "_email", "left_anti")


def rows_to_keep(rows: DataFrame, ids: DataFrame, emails: DataFrame, id_col: str, email: Column | None) -> DataFrame:
    """The rows that belong to no deleted account, by their id or, where it is null, by their email.

    Rows without an id or an email stay out of the joins, where they would all
    meet in one task.
    """
    named = rows.where(F.col(id_col).isNotNull())
    nameless = rows.where(F.col(id_col).isNull())
    kept = named.join(ids, F.col(id_col) == F.col("_id"), "left_anti")
    if email is None:
        return kept.unionByName(nameless)
    looked_up = nameless.withColumn("_row_email", email)
    known = looked_up.where(F.col("_row_email").isNotNull()).join(emails, F.col("_row_email") == F.col("_email"), "left_anti")
    return kept.unionByName(known.drop("_row_email")).unionByName(looked_up.where(F.col("_row_email").isNull()).drop("_row_email"))
