"""Independent DuckDB statements of what the jobs over the order of events return."""

from __future__ import annotations

from .duckdb_sql import IP_LOCATION_CTE, PAIRS_CTE, PURCHASES_CTE, _ipv4
from .locations_sql import _IN, _KM

ANONYMOUS_EVENT_ATTRIBUTION_SQL = """
WITH lost AS (
  SELECT DISTINCT message_id, anonymous_id, timestamp FROM tracks
  WHERE user_id IS NULL AND NOT EXISTS (SELECT 1 FROM users_raw u WHERE u.email = context_traits_email)
),
known AS (SELECT DISTINCT anonymous_id, timestamp, user_id FROM tracks WHERE user_id IS NOT NULL),
ranked AS (
  SELECT l.*, k.user_id, k.timestamp AS identified_at, k.timestamp <= l.timestamp AS earlier,
         row_number() OVER (PARTITION BY l.message_id
           ORDER BY k.timestamp <= l.timestamp DESC, abs(epoch_us(k.timestamp) - epoch_us(l.timestamp)), k.user_id) AS n
  FROM lost l LEFT JOIN known k USING (anonymous_id)
)
SELECT message_id, anonymous_id, user_id, identified_at,
       CASE WHEN earlier THEN 'earlier' WHEN NOT earlier THEN 'later' END AS direction
FROM ranked WHERE n = 1"""

MEMBERSHIP_PURCHASE_MATCH_SQL = f"""
WITH {PURCHASES_CTE},
numbered AS (SELECT *, row_number() OVER () AS row FROM subscriptions),
ranked AS (
  SELECT s.*, p.timestamp AS purchase_time, p.ip,
         row_number() OVER (PARTITION BY s.row
           ORDER BY abs(epoch_us(p.timestamp) - epoch_us(s.merged_sub_start_time)), p.timestamp, p.ip NULLS LAST) AS n
  FROM numbered s LEFT JOIN purchases p ON p.user_id = s.user_id
   AND p.timestamp BETWEEN s.merged_sub_start_time - INTERVAL 168 HOUR AND s.merged_sub_start_time + INTERVAL 168 HOUR
)
SELECT subscription_id, user_id, source, purchase_time, ip FROM ranked WHERE n = 1"""

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH {IP_LOCATION_CTE},
events AS (SELECT DISTINCT message_id, user_id, timestamp, {_ipv4("context_ip")} AS ipv4 FROM tracks WHERE user_id IS NOT NULL),
placed AS (
  SELECT e.*, b.latitude, b.longitude, b.accuracy_radius,
         row_number() OVER (PARTITION BY e.message_id
           ORDER BY b.network_last_integer - b.network_start_integer, b.network) AS n
  FROM events e JOIN ip_location b ON e.ipv4 {_IN}
  WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL
),
pairs AS (
  SELECT user_id, message_id, timestamp, latitude, longitude, accuracy_radius, lag(message_id) OVER w AS previous_message_id,
         lag(timestamp) OVER w AS t0, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0, lag(accuracy_radius) OVER w AS r0
  FROM placed WHERE n = 1 WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, message_id)
),
moves AS (
  SELECT *, {_KM.format(lat1="lat0", lon1="lon0", lat2="latitude", lon2="longitude")} AS distance_km,
         (epoch_us(timestamp) - epoch_us(t0)) / 1e6 AS seconds
  FROM pairs WHERE t0 IS NOT NULL
)
SELECT user_id, message_id, previous_message_id, distance_km, seconds FROM moves
WHERE distance_km - accuracy_radius - r0 > 900 * seconds / 3600"""

HOME_ZIP_HISTORY_SQL = f"""
WITH {IP_LOCATION_CTE},{PAIRS_CTE},
messages AS (
  SELECT DISTINCT user_id, message_id, date_trunc('month', timestamp)::DATE AS month, {_ipv4("ip")} AS ipv4 FROM resolved
),
visits AS (
  SELECT DISTINCT m.user_id, m.message_id, m.month, b.postal_code
  FROM messages m JOIN ip_location b ON m.ipv4 {_IN} WHERE b.postal_code IS NOT NULL
),
homes AS (
  SELECT user_id, month, postal_code, count(*) AS events,
         row_number() OVER (PARTITION BY user_id, month ORDER BY count(*) DESC, postal_code) AS n
  FROM visits GROUP BY user_id, month, postal_code
),
marked AS (
  SELECT *, lag(postal_code) OVER (PARTITION BY user_id ORDER BY month) IS DISTINCT FROM postal_code AS moved FROM homes WHERE n = 1
),
runs AS (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY user_id ORDER BY month) AS run FROM marked),
periods AS (SELECT user_id, postal_code, min(month) AS valid_from, sum(events)::BIGINT AS events FROM runs GROUP BY user_id, postal_code, run)
SELECT user_id, postal_code, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, events FROM periods"""

BLOCK_ZIP_INFERENCE_SQL = f"""
WITH {IP_LOCATION_CTE},{PAIRS_CTE},
zips AS (
  SELECT DISTINCT metadata_id AS user_id, lpad(zip, greatest(5, length(zip))::INT, '0') AS zip
  FROM (SELECT *, split_part(address_postal_code, '-', 1) AS zip FROM billing_customers)
  WHERE zip IS NOT NULL
),
blocks AS (
  SELECT * FROM ip_location
  WHERE network_start_integer IS NOT NULL AND postal_code IS NULL AND NOT is_anonymous_proxy AND NOT is_satellite_provider
),
seen AS (
  SELECT DISTINCT b.network, r.user_id
  FROM (SELECT DISTINCT user_id, {_ipv4("ip")} AS ipv4 FROM resolved) r JOIN blocks b ON r.ipv4 {_IN}
),
votes AS (
  SELECT network, zip, count(*) AS votes, row_number() OVER (PARTITION BY network ORDER BY count(*) DESC, zip) AS n
  FROM seen JOIN zips USING (user_id) GROUP BY network, zip
),
voters AS (SELECT network, count(DISTINCT user_id) AS voters FROM seen JOIN zips USING (user_id) GROUP BY network)
SELECT b.network, v.zip AS postal_code, coalesce(v.votes, 0) AS votes, coalesce(w.voters, 0) AS voters
FROM blocks b LEFT JOIN votes v ON b.network = v.network AND v.n = 1 LEFT JOIN voters w ON b.network = w.network"""
