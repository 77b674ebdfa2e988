"""Independent DuckDB statements of the final tables the streaming jobs maintain,
over the raw tables registered as views under their own names."""

from __future__ import annotations

from .duckdb_sql import _ALL, AREA, GEOLOCATE_EVENTS_SQL, IP_LOCATION_CTE, USER_EVENT_IP_COUNTS_SQL, USER_PURCHASE_IP_SQL, USER_TOP_IP_SQL, _ipv4

STREAMING_USER_EVENT_IP_COUNTS_SQL = USER_EVENT_IP_COUNTS_SQL
STREAMING_TOP_IP_SQL = USER_TOP_IP_SQL
STREAMING_PURCHASE_IP_SQL = USER_PURCHASE_IP_SQL
STREAMING_GEOLOCATE_EVENTS_SQL = GEOLOCATE_EVENTS_SQL
INCREMENTAL_USER_IP_COUNTS_SQL = USER_EVENT_IP_COUNTS_SQL
PURCHASE_IP_UPSERT_SQL = USER_PURCHASE_IP_SQL

STREAMING_DAILY_EVENTS_PER_ZIP_SQL = (
    "WITH "
    + IP_LOCATION_CTE
    + f""",
t AS (SELECT row_number() OVER () AS row_id, CAST(timestamp AS DATE) AS day, {_ipv4("context_ip")} AS ipv4 FROM tracks),
z AS (
  SELECT DISTINCT t.row_id, t.day, b.postal_code
  FROM t JOIN ip_location b ON t.ipv4 BETWEEN b.network_start_integer AND b.network_last_integer
  WHERE b.postal_code IS NOT NULL
)
SELECT day, postal_code, count(*) AS events FROM z GROUP BY day, postal_code"""
)

STREAMING_MEMBER_AUDIENCE_SQL = _ALL + f"\nSELECT DISTINCT user_id FROM audience_any WHERE area = '{AREA}'"
