"""Independent DuckDB statements of what the data-quality and audit jobs return,
over the raw tables registered as views under their own names."""

from __future__ import annotations

from .duckdb_sql import _CIDR, IP_LOCATION_CTE, PAIRS_CTE, _ipv4, _url_decoded, _url_email, _url_raw

TRACKS_DEDUP_SQL = "SELECT DISTINCT * FROM tracks"

IDENTITY_RESOLUTION_STATS_SQL = """
WITH tagged AS (
  SELECT t.*,
         CASE WHEN t.user_id IS NOT NULL THEN 'own_id'
              WHEN EXISTS (SELECT 1 FROM users_raw u WHERE u.email = t.context_traits_email) THEN 'email'
              ELSE 'unresolved' END AS method
  FROM tracks t
),
users_per AS (
  SELECT 'own_id' AS method, count(DISTINCT user_id) AS users FROM tagged WHERE method = 'own_id'
  UNION ALL
  SELECT 'email', count(DISTINCT u.user_id) FROM tagged t JOIN users_raw u ON u.email = t.context_traits_email
  WHERE t.method = 'email'
  UNION ALL SELECT 'unresolved', 0
),
methods AS (SELECT * FROM (VALUES ('own_id'), ('email'), ('unresolved')) v(method))
SELECT m.method, (SELECT count(*) FROM tagged t WHERE t.method = m.method) AS events, u.users
FROM methods m JOIN users_per u USING (method)
"""

SHARED_EMAIL_REPORT_SQL = """
SELECT email, count(DISTINCT user_id) AS users, list_sort(list(DISTINCT user_id)) AS user_ids
FROM users_raw WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT user_id) >= 2
"""

_IP_USER_COUNTS = (
    "WITH "
    + PAIRS_CTE
    + f""",
ip_counts AS (
  SELECT ip, {_ipv4("ip")} AS ipv4, count(DISTINCT user_id) AS users, count(*) AS events
  FROM resolved WHERE ip IS NOT NULL GROUP BY ip
)"""
)

IP_USER_COUNTS_SQL = _IP_USER_COUNTS + "\nSELECT * FROM ip_counts"

TOP_SHARED_IPS_SQL = (
    _IP_USER_COUNTS
    + """
SELECT CAST(rank AS INTEGER), ip, users, events FROM (
  SELECT row_number() OVER (ORDER BY users DESC, events DESC, ip ASC) AS rank, ip, users, events FROM ip_counts
) WHERE rank <= 100
"""
)

INVALID_IP_QUARANTINE_SQL = f"""
SELECT message_id, context_ip, CASE WHEN strpos(context_ip, ':') > 0 THEN 'ipv6' ELSE 'malformed' END AS reason
FROM tracks WHERE context_ip IS NOT NULL AND {_ipv4("context_ip")} IS NULL
"""

LATE_EVENT_REPORT_SQL = """
WITH m AS (SELECT DISTINCT message_id, timestamp, received_at FROM tracks),
lag AS (SELECT *, epoch_us(received_at) - epoch_us(timestamp) AS us FROM m)
SELECT CAST(timestamp AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE us > 86400000000) AS late_1d,
       count(*) FILTER (WHERE us > 7 * 86400000000) AS late_7d,
       max(CAST(floor(us / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM lag GROUP BY 1
"""

_VALID_LOCATION = "WITH " + IP_LOCATION_CTE + ", v AS (SELECT * FROM ip_location WHERE network_start_integer IS NOT NULL)"

IP_BLOCK_VALIDATION_SQL = (
    _VALID_LOCATION
    + f"""
SELECT network, 'invalid' AS problem FROM ip_blocks WHERE NOT coalesce(regexp_full_match(network, '{_CIDR}'), false)
UNION
SELECT network, 'host_bits' FROM ip_parsed WHERE valid AND addr % size <> 0
UNION
SELECT a.network, 'overlap' FROM v a JOIN v b
  ON a.network <> b.network
 AND a.network_start_integer <= b.network_last_integer AND b.network_start_integer <= a.network_last_integer
"""
)

OVERLAPPING_BLOCKS_SQL = (
    _VALID_LOCATION
    + """
SELECT a.network AS network_a, b.network AS network_b, a.postal_code AS postal_a, b.postal_code AS postal_b
FROM v a JOIN v b
  ON a.network_start_integer <= b.network_last_integer AND b.network_start_integer <= a.network_last_integer
WHERE a.network_start_integer < b.network_start_integer
   OR (a.network_start_integer = b.network_start_integer
       AND (a.network_last_integer > b.network_last_integer
            OR (a.network_last_integer = b.network_last_integer AND a.network < b.network)))
"""
)

ZIP_SOURCE_QUALITY_SQL = """
WITH checks AS (
  SELECT
    count(*) FILTER (WHERE regexp_full_match(Zipcode, '[0-9]{1,4}')) AS short_zipcode,
    count(*) FILTER (WHERE regexp_full_match(Zipcode, '[0-9]{5}-[0-9]{4}')) AS plus4_zipcode,
    count(*) FILTER (WHERE regexp_matches(Zipcode, '^\\s|\\s$')) AS zipcode_whitespace,
    count(*) FILTER (WHERE City <> upper(City)) AS city_not_upper,
    count(*) FILTER (WHERE regexp_matches(City, '^\\s|\\s$')) AS city_whitespace,
    count(*) FILTER (WHERE State <> upper(State)) AS state_not_upper,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zip_source)) AS repeated_line
  FROM zip_source
)
UNPIVOT checks ON COLUMNS(*) INTO NAME problem VALUE rows
"""

ZIP_IP_RANGES_SQL = (
    _VALID_LOCATION
    + """,
z AS (SELECT postal_code, network_start_integer AS s, network_last_integer AS e FROM v WHERE postal_code IS NOT NULL),
marked AS (
  SELECT *, max(e) OVER (PARTITION BY postal_code ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM z
),
runs AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s > reach + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY postal_code ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
)
SELECT postal_code, min(s) AS range_start, max(e) AS range_end, max(e) - min(s) + 1 AS addresses
FROM runs GROUP BY postal_code, run
"""
)

PURCHASE_CHANNEL_MIX_SQL = f"""
WITH ids AS (SELECT DISTINCT email, metadata_id AS user_id FROM billing_customers WHERE email IS NOT NULL),
rows AS (
  SELECT 'web_action' AS channel, a.message_id, a.timestamp, coalesce(a.user_id, i.user_id) AS user_id
  FROM web_action a LEFT JOIN ids i ON a.email = i.email
  WHERE a.type = 'payment.PURCHASE_PLAN_SUCCESS' AND a.path <> '/render2'
  UNION ALL
  SELECT 'web_step', s.message_id, s.timestamp, i.user_id
  FROM (SELECT *, {_url_email("context_page_url")} AS url_email FROM web_step
        WHERE step = 'confirmation' AND user_id IS NULL) s
  LEFT JOIN ids i ON s.url_email = i.email
  UNION ALL
  SELECT 'ios', message_id, timestamp, user_id FROM ios_subscribe WHERE status = 'success'
  UNION ALL
  SELECT 'android', message_id, timestamp, user_id FROM android_subscribe WHERE status = 'success'
)
SELECT channel, CAST(timestamp AS DATE) AS day, count(DISTINCT message_id) AS purchases, count(DISTINCT user_id) AS users
FROM rows WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

PURCHASE_URL_EMAIL_AUDIT_SQL = f"""
WITH s AS (
  SELECT {_url_raw("context_page_url")} AS raw, {_url_decoded("context_page_url")} AS decoded,
         {_url_email("context_page_url")} AS email
  FROM web_step WHERE step = 'confirmation' AND user_id IS NULL
),
tagged AS (
  SELECT CASE WHEN raw IS NULL THEN 'no_param'
              WHEN decoded IS NULL THEN 'undecodable'
              WHEN email IS NULL THEN 'empty'
              WHEN email IN (SELECT email FROM billing_customers WHERE email IS NOT NULL) THEN 'matched'
              ELSE 'unmatched' END AS outcome
  FROM s
),
outcomes AS (SELECT * FROM (VALUES ('no_param'), ('empty'), ('undecodable'), ('matched'), ('unmatched')) v(outcome))
SELECT o.outcome, count(t.outcome) AS rows FROM outcomes o LEFT JOIN tagged t USING (outcome) GROUP BY o.outcome
"""

IP_BLOCK_COVERAGE_SQL = (
    _VALID_LOCATION
    + f""",
lv AS (SELECT *, CAST(split_part(network, '/', 2) AS INTEGER) AS prefix_length FROM v),
per_ip AS (
  SELECT {_ipv4("context_ip")} AS ipv4, count(*) AS n FROM tracks
  WHERE {_ipv4("context_ip")} IS NOT NULL GROUP BY 1
),
hits AS (
  SELECT DISTINCT p.ipv4, p.n, b.prefix_length
  FROM per_ip p JOIN lv b ON p.ipv4 BETWEEN b.network_start_integer AND b.network_last_integer
)
SELECT b.prefix_length, b.blocks, coalesce(h.addresses, 0) AS addresses, coalesce(h.events, 0) AS events
FROM (SELECT prefix_length, count(*) AS blocks FROM lv GROUP BY 1) b
LEFT JOIN (SELECT prefix_length, count(*) AS addresses, sum(n) AS events FROM hits GROUP BY 1) h USING (prefix_length)"""
)
