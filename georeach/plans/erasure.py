"""Erasing deleted accounts from every table that holds user data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import url_param_email
from ..operators.erasure import deleted_accounts, rows_to_keep
from ..sources.publish import new_run_id, publish_tables, stage_table
from ..sources.tables import table_path
from .duckdb_sql import _url_email

# Each table's account id, and the column with the email or URL that tells whose row it is if the id is null.
USER_TABLES = {
    "users_raw": ("user_id", None),
    "tracks": ("user_id", "context_traits_email"),
    "billing_customers": ("metadata_id", "email"),
    "web_action": ("user_id", "email"),
    "web_step": ("user_id", "context_page_url"),
    "ios_subscribe": ("user_id", None),
    "android_subscribe": ("user_id", None),
    "subscriptions": ("user_id", None),
    "user_signup_ip": ("user_id", None),
}


def erase_deleted_users(spark: SparkSession, root: str) -> DataFrame:
    """Write all tables anew without the rows of deleted accounts, and tell how many went and stayed.

    The kept rows are published as `kept_<table>`, all tables at one instant and
    only once all are complete. The input tables stay as they are.
    """
    tables = {name: spark.read.parquet(table_path(root, name)) for name in USER_TABLES}
    ids, emails = deleted_accounts(tables["users_raw"])
    run, staged, report = new_run_id(), {}, []
    for name, (id_col, source) in USER_TABLES.items():
        email = None if source is None else url_param_email(source) if source.endswith("url") else F.col(source)
        live = f"kept_{name}"
        staged[live] = stage_table(rows_to_keep(tables[name], ids, emails, id_col, email).select(tables[name].columns), live, run)
        kept = spark.table(staged[live]).count()
        report.append((name, tables[name].count() - kept, kept))
    publish_tables(spark, staged, "kept_tables")
    return spark.createDataFrame(report, "table_name string, erased long, kept long")


def _erased(name: str) -> str:
    id_col, source = USER_TABLES[name]
    email = "NULL" if source is None else _url_email(source) if source.endswith("url") else source
    gone = f"coalesce({id_col} IN (SELECT user_id FROM gone) OR ({id_col} IS NULL AND {email} IN (SELECT email FROM emails)), false)"
    return f"SELECT '{name}' AS table_name, count(*) FILTER ({gone}) AS erased, count(*) FILTER (NOT {gone}) AS kept FROM {name}"


ERASE_DELETED_USERS_SQL = f"""
WITH gone AS (SELECT * FROM users_raw WHERE status = 'deleted'),
emails AS (
  SELECT email FROM gone WHERE email IS NOT NULL
  EXCEPT SELECT email FROM users_raw WHERE status IS DISTINCT FROM 'deleted'
)
{" UNION ALL ".join(map(_erased, USER_TABLES))}"""
