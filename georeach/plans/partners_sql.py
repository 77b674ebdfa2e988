"""Independent statements of what the partner jobs return, in DuckDB SQL over the raw tables."""

from __future__ import annotations

from .duckdb_sql import _ALL, _ipv4, _url_email, COUNTS_CTE, PURCHASES_CTE
from .locations_sql import USER_LOCATION_BEST_SQL

_INBOX = r"nullif(regexp_replace(translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '')"

AUDIENCE_MONTHLY_CHANGES_SQL = (
    _ALL
    + f""",
months AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS t),
tops AS (
  SELECT t, user_id, {_ipv4("ip")} AS ipv4 FROM (
    SELECT m.t, r.user_id, r.ip, row_number() OVER (PARTITION BY m.t, r.user_id ORDER BY count(*) DESC, r.ip ASC NULLS LAST) AS rn
    FROM months m JOIN resolved r ON r.received_at <= m.t GROUP BY m.t, r.user_id, r.ip
  ) WHERE rn = 1
),
addrs AS (SELECT * FROM tops UNION SELECT m.t, p.user_id, p.ipv4 FROM months m JOIN purchases p ON p.timestamp <= m.t),
present AS (
  SELECT DISTINCT b.area, a.t, a.user_id
  FROM addrs a JOIN region_blocks b ON a.ipv4 BETWEEN b.network_start_integer AND b.network_last_integer
  JOIN subscriptions s ON s.user_id = a.user_id AND s.merged_sub_start_time <= a.t AND s.merged_sub_exp_time > a.t
)
SELECT area, t AS month_start, user_id, 'joined' AS change FROM present p
WHERE NOT EXISTS (FROM present q WHERE q.area = p.area AND q.user_id = p.user_id AND q.t = p.t - INTERVAL 1 MONTH)
UNION ALL
SELECT area, t + INTERVAL 1 MONTH, user_id, 'left' FROM present p
WHERE t < TIMESTAMP '2025-01-01'
  AND NOT EXISTS (FROM present q WHERE q.area = p.area AND q.user_id = p.user_id AND q.t = p.t + INTERVAL 1 MONTH)"""
)

CAMPAIGN_ATTRIBUTION_SQL = (
    "WITH "
    + COUNTS_CTE
    + ","
    + PURCHASES_CTE
    + f""",
visits AS (
  SELECT * FROM (SELECT user_id, timestamp, {_url_email("context_page_url").replace("userEmail", "utm_campaign")} AS campaign FROM resolved)
  WHERE campaign IS NOT NULL
),
bought AS (SELECT *, row_number() OVER () AS id FROM purchases),
led AS (
  SELECT DISTINCT b.id, b.user_id, v.campaign FROM bought b LEFT JOIN visits v
  ON v.user_id = b.user_id AND v.timestamp BETWEEN b.timestamp - INTERVAL 720 HOUR AND b.timestamp
),
credits AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY id) AS part FROM led)
SELECT c.campaign, count(d.id) AS purchases, count(DISTINCT d.user_id) AS buyers, coalesce(sum(d.part), 0) AS credit
FROM (SELECT DISTINCT campaign FROM visits UNION ALL SELECT NULL) c
LEFT JOIN credits d ON c.campaign IS NOT DISTINCT FROM d.campaign GROUP BY c.campaign"""
)

EMAIL_VARIANT_RECOVERY_SQL = f"""
WITH payers AS (SELECT email, metadata_id AS user_id FROM billing_customers WHERE metadata_id IS NOT NULL),
messages AS (
  SELECT 'tracks' AS feed, message_id, context_traits_email AS email FROM tracks
  WHERE user_id IS NULL AND NOT EXISTS (FROM users_raw u WHERE u.email = context_traits_email)
  UNION ALL
  SELECT 'web_action', message_id, email FROM web_action a
  WHERE type = 'payment.PURCHASE_PLAN_SUCCESS' AND path <> '/render2' AND user_id IS NULL
    AND NOT EXISTS (FROM payers p WHERE p.email = a.email)
  UNION ALL
  SELECT 'web_step', message_id, url_email FROM (SELECT *, {_url_email("context_page_url")} AS url_email FROM web_step) s
  WHERE step = 'confirmation' AND user_id IS NULL AND NOT EXISTS (FROM payers p WHERE p.email = s.url_email)
),
known AS (
  SELECT true AS events, email, user_id FROM users_raw UNION ALL SELECT false, email, user_id FROM payers
)
SELECT DISTINCT m.feed, m.message_id, k.user_id
FROM messages m JOIN known k ON k.events = (m.feed = 'tracks') AND {_INBOX.format(c="m.email")} = {_INBOX.format(c="k.email")}"""

MEMBER_RETENTION_BY_AREA_SQL = (
    _ALL
    + f""",
best AS ({USER_LOCATION_BEST_SQL}),
cohorts AS (SELECT user_id, date_trunc('month', min(merged_sub_start_time)) AS cohort FROM subscriptions GROUP BY user_id),
placed AS (
  SELECT c.user_id, c.cohort, z.area FROM cohorts c LEFT JOIN (
    SELECT DISTINCT b.user_id, m.area FROM best b JOIN metro m ON b.postal_code = m.postal_code
  ) z ON z.user_id = c.user_id
),
months AS (
  SELECT p.*, unnest(generate_series(p.cohort + INTERVAL 1 MONTH, TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS t FROM placed p
)
SELECT area, CAST(cohort AS DATE) AS cohort, CAST(t AS DATE) AS month_start, count(*) AS members,
       count(*) FILTER (WHERE EXISTS (FROM subscriptions s WHERE s.user_id = m.user_id AND s.merged_sub_start_time <= m.t AND s.merged_sub_exp_time > m.t)) AS retained
FROM months m GROUP BY area, cohort, t"""
)

PARTNER_ZIP_REPORT_SQL = (
    _ALL
    + f""",
best AS ({USER_LOCATION_BEST_SQL}),
zips AS (
  SELECT postal_code AS zip, count(*) AS n FROM best
  WHERE postal_code IS NOT NULL AND user_id IN (SELECT user_id FROM members) GROUP BY postal_code
),
pools AS (SELECT left(zip, 3) AS prefix, CAST(sum(n) AS BIGINT) AS n FROM zips WHERE n < 10 GROUP BY left(zip, 3))
SELECT 'zip' AS level, zip AS place, n AS members FROM zips WHERE n >= 10
UNION ALL SELECT 'prefix', prefix, n FROM pools WHERE n >= 10
UNION ALL SELECT 'rest', NULL, CAST(sum(n) AS BIGINT) FROM pools WHERE n < 10 HAVING sum(n) >= 10"""
)
