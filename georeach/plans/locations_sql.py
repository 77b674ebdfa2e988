"""Independent DuckDB statements of what the location jobs return, over the
raw tables registered as views under their own names. Range joins are bare
BETWEEN conditions, so they check the bucketed joins of the Spark plans."""

from __future__ import annotations

from .duckdb_sql import _ALL, _LATEST_PURCHASE, _LATEST_SIGNUP, COUNTS_CTE, IP_LOCATION_CTE, _ipv4

_IN = "BETWEEN b.network_start_integer AND b.network_last_integer"
_KM = (
    "2 * 6371 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    " + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))"
)
_MEMBER_ADDRS = """
member_addrs AS (
  SELECT m.user_id, p.ipv4 FROM members m JOIN purchases p USING (user_id)
  UNION
  SELECT m.user_id, t.ipv4 FROM members m JOIN top_ip t USING (user_id)
)"""
_WITH_ALL = _ALL + "," + _MEMBER_ADDRS + "," + _LATEST_PURCHASE + "," + _LATEST_SIGNUP

MEMBERS_BY_ZIP_SQL = (
    _WITH_ALL
    + f"""
SELECT b.postal_code, count(DISTINCT a.user_id) AS members
FROM member_addrs a JOIN ip_location b ON a.ipv4 {_IN}
WHERE b.postal_code IS NOT NULL GROUP BY b.postal_code"""
)

USERS_MISSING_LOCATION_SQL = (
    _WITH_ALL
    + f"""
SELECT m.user_id,
       m.user_id IN (SELECT user_id FROM purchases) AS has_purchase,
       m.user_id IN (SELECT user_id FROM top_ip) AS has_top_ip
FROM members m
WHERE m.user_id NOT IN (SELECT a.user_id FROM member_addrs a JOIN ip_location b ON a.ipv4 {_IN})"""
)

USER_LOCATION_BEST_SQL = (
    _WITH_ALL
    + f""",
home AS (
  SELECT t.user_id, t.ip, b.postal_code,
         row_number() OVER (PARTITION BY t.user_id ORDER BY b.network_start_integer DESC, b.network ASC) AS rn
  FROM top_ip t JOIN ip_location b ON t.ipv4 {_IN}
)
SELECT user_id, 'purchase' AS source, ip, postal_code FROM located_purchase WHERE rn = 1
UNION ALL
SELECT user_id, 'top_ip', ip, postal_code FROM home
WHERE rn = 1 AND user_id NOT IN (SELECT user_id FROM located_purchase)"""
)

DISTINCT_IP_LOCATIONS_SQL = (
    "WITH "
    + IP_LOCATION_CTE
    + f""",
addrs AS (
  SELECT DISTINCT v FROM (
    SELECT {_ipv4("context_ip")} AS v FROM tracks
    UNION ALL SELECT {_ipv4("context_ip")} FROM web_action
    UNION ALL SELECT {_ipv4("context_ip")} FROM web_step
    UNION ALL SELECT {_ipv4("context_ip")} FROM ios_subscribe
    UNION ALL SELECT {_ipv4("context_ip")} FROM android_subscribe
    UNION ALL SELECT {_ipv4("ip")} FROM user_signup_ip
  ) WHERE v IS NOT NULL
)
SELECT a.v AS ipv4, b.network, b.postal_code FROM addrs a LEFT JOIN ip_location b ON a.v {_IN}"""
)

UNMAPPED_ZIP_RATE_SQL = (
    _WITH_ALL
    + f""",
mapped AS (
  SELECT count(*) AS users,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ip_location b WHERE b.postal_code IS NOT NULL AND t.ipv4 {_IN})) AS mapped
  FROM top_ip t
)
SELECT users, users - mapped AS unmapped, CASE WHEN users > 0 THEN (users - mapped) / users END AS unmapped_share FROM mapped"""
)

SIGNUP_TOP_IP_MATCH_SQL = (
    _WITH_ALL
    + """
SELECT count(*) FILTER (WHERE coalesce(t.ip = s.ip, false)) AS signup_majority,
       count(*) FILTER (WHERE NOT coalesce(t.ip = s.ip, false)) AS not_signup_majority
FROM top_ip t JOIN (SELECT * FROM signups WHERE rn = 1) s USING (user_id)"""
)

REGION_EVENT_SHARE_SQL = (
    _WITH_ALL
    + f""",
harbor_blocks AS (SELECT * FROM region_blocks WHERE area = 'harbor'),
per_pair AS (
  SELECT r.user_id, EXISTS (SELECT 1 FROM harbor_blocks b WHERE {_ipv4("r.ip")} {_IN}) AS inside FROM resolved r
)
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE inside) AS region_events,
       (count(*) FILTER (WHERE inside)) / count(*) AS share
FROM per_pair GROUP BY user_id"""
)

USERS_WITHIN_RADIUS_SQL = (
    _WITH_ALL
    + f""",
d AS (
  SELECT t.user_id, {_KM.format(lat1="40.75", lon1="-73.99", lat2="b.latitude", lon2="b.longitude")} AS km
  FROM top_ip t JOIN ip_location b ON t.ipv4 {_IN}
  WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL AND t.user_id IN (SELECT user_id FROM members)
)
SELECT user_id, min(km) AS distance_km FROM d GROUP BY user_id HAVING min(km) <= 50"""
)

MEMBER_TREND_SQL = """
WITH t AS (
  SELECT CAST(x AS TIMESTAMP) AS month_start
  FROM (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS x)
)
SELECT t.month_start, count(DISTINCT s.user_id) AS members
FROM t LEFT JOIN subscriptions s ON s.merged_sub_start_time <= t.month_start AND s.merged_sub_exp_time > t.month_start
GROUP BY t.month_start"""

_BILLING_ZIPS = """
bill AS (
  SELECT DISTINCT metadata_id AS user_id,
         CASE WHEN length(split_part(address_postal_code, '-', 1)) < 5
              THEN lpad(split_part(address_postal_code, '-', 1), 5, '0')
              ELSE split_part(address_postal_code, '-', 1) END AS zip
  FROM billing_customers WHERE address_postal_code IS NOT NULL AND metadata_id IS NOT NULL
)"""

BILLING_ZIP_AGREEMENT_SQL = (
    _WITH_ALL
    + ","
    + _BILLING_ZIPS
    + f""",
home AS (
  SELECT DISTINCT t.user_id, b.postal_code AS zip FROM top_ip t JOIN ip_location b ON t.ipv4 {_IN}
  WHERE b.postal_code IS NOT NULL AND t.user_id IN (SELECT user_id FROM bill)
),
per_user AS (
  SELECT user_id, bool_or((user_id, zip) IN (SELECT (user_id, zip) FROM bill)) AS same FROM home GROUP BY user_id
)
SELECT count(*) AS users, count(*) FILTER (WHERE same) AS same_zip, count(*) FILTER (WHERE NOT same) AS different_zip
FROM per_user"""
)

EVENTS_PER_ZIP_SQL = (
    _WITH_ALL
    + f""",
t AS (SELECT row_number() OVER () AS row_id, {_ipv4("context_ip")} AS ipv4 FROM tracks),
tz AS (
  SELECT DISTINCT t.row_id, b.postal_code FROM t JOIN ip_location b ON t.ipv4 {_IN} WHERE b.postal_code IS NOT NULL
),
uz AS (
  SELECT DISTINCT b.postal_code, r.user_id FROM resolved r JOIN ip_location b ON {_ipv4("r.ip")} {_IN}
  WHERE b.postal_code IS NOT NULL
)
SELECT e.postal_code, e.events, coalesce(u.users, 0) AS users
FROM (SELECT postal_code, count(*) AS events FROM tz GROUP BY postal_code) e
LEFT JOIN (SELECT postal_code, count(*) AS users FROM uz GROUP BY postal_code) u USING (postal_code)"""
)

DAILY_PURCHASES_BY_ZIP_SQL = (
    _WITH_ALL
    + f""",
pz AS (
  SELECT DISTINCT p.user_id, p.email, p.timestamp, p.ip, p.ipv4, b.postal_code
  FROM purchases p JOIN ip_location b ON p.ipv4 {_IN}
  WHERE b.postal_code IS NOT NULL AND p.timestamp IS NOT NULL
)
SELECT CAST(timestamp AS DATE) AS day, postal_code, count(*) AS purchases, count(DISTINCT user_id) AS users
FROM pz GROUP BY 1, 2"""
)

USER_IP_DIVERSITY_SQL = (
    _WITH_ALL
    + f""",
ua AS (SELECT DISTINCT user_id, {_ipv4("ip")} AS ipv4 FROM resolved),
z AS (
  SELECT ua.user_id, count(DISTINCT b.postal_code) AS zips FROM ua JOIN ip_location b ON ua.ipv4 {_IN}
  GROUP BY ua.user_id
)
SELECT ua.user_id, count(DISTINCT ua.ipv4) AS addresses, count(DISTINCT ua.ipv4 // 256) AS nets_24,
       coalesce(max(z.zips), 0) AS zips
FROM ua LEFT JOIN z USING (user_id) GROUP BY ua.user_id"""
)

USERS_MULTI_ZIP_SQL = "SELECT user_id, zips FROM (" + USER_IP_DIVERSITY_SQL + ") WHERE zips >= 3"

HOME_PURCHASE_DISTANCE_SQL = (
    _WITH_ALL
    + f""",
tb AS (
  SELECT t.user_id, b.network, b.latitude AS lat, b.longitude AS lon FROM top_ip t JOIN ip_location b ON t.ipv4 {_IN}
  WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL
),
pb AS (
  SELECT p.user_id, b.network, b.latitude AS lat, b.longitude AS lon
  FROM (SELECT * FROM located_purchase WHERE rn = 1) p JOIN ip_location b ON p.ipv4 {_IN}
  WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL
)
SELECT tb.user_id, tb.network AS top_network, pb.network AS purchase_network,
       {_KM.format(lat1="tb.lat", lon1="tb.lon", lat2="pb.lat", lon2="pb.lon")} AS distance_km
FROM tb JOIN pb USING (user_id)"""
)

ZIP_CENTROIDS_SQL = """
SELECT postal_code, count(*) AS blocks,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located,
       avg(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS latitude,
       avg(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS longitude
FROM ip_blocks WHERE postal_code IS NOT NULL GROUP BY postal_code"""


def _half_top(cond: str) -> str:
    return f"""(
  SELECT user_id, ip FROM (
    SELECT user_id, ip, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, ip ASC NULLS LAST) AS rn
    FROM resolved WHERE {cond} GROUP BY user_id, ip
  ) WHERE rn = 1
)"""


TOP_IP_DRIFT_SQL = (
    "WITH "
    + COUNTS_CTE
    + f"""
SELECT a.user_id, a.ip AS ip_before, b.ip AS ip_after
FROM {_half_top("timestamp < TIMESTAMP '2024-07-01 00:00:00'")} a
JOIN {_half_top("timestamp >= TIMESTAMP '2024-07-01 00:00:00'")} b USING (user_id)
WHERE a.ip IS DISTINCT FROM b.ip"""
)

PROXY_EVENT_SHARE_SQL = (
    _WITH_ALL
    + f""",
flags AS (
  SELECT r.row_id, r.user_id, bool_or(coalesce(b.is_anonymous_proxy OR b.is_satellite_provider, false)) AS proxy
  FROM (SELECT row_number() OVER () AS row_id, user_id, {_ipv4("ip")} AS ipv4 FROM resolved) r
  JOIN ip_location b ON r.ipv4 {_IN}
  GROUP BY r.row_id, r.user_id
)
SELECT user_id, count(*) AS located, count(*) FILTER (WHERE proxy) AS proxy,
       (count(*) FILTER (WHERE proxy)) / count(*) AS share
FROM flags GROUP BY user_id"""
)

REGION_OVERLAP_SQL = (
    _WITH_ALL
    + """
SELECT user_id, count(*) AS regions, list_sort(list(area)) AS areas
FROM (SELECT DISTINCT user_id, area FROM audience_any) GROUP BY user_id HAVING count(*) >= 2"""
)

SIGNUP_LOCATION_AGREEMENT_SQL = (
    _WITH_ALL
    + f""",
bought AS (SELECT user_id, postal_code AS purchase_zip FROM located_purchase WHERE rn = 1),
s AS (SELECT user_id, ipv4 FROM signups WHERE rn = 1),
sz AS (
  SELECT s.user_id, b.postal_code AS zip FROM s JOIN ip_location b ON s.ipv4 {_IN} WHERE b.postal_code IS NOT NULL
)
SELECT p.user_id, p.purchase_zip,
       EXISTS (SELECT 1 FROM sz WHERE sz.user_id = p.user_id AND sz.zip = p.purchase_zip) AS same_zip
FROM bought p JOIN s USING (user_id)"""
)
