"""Independent DuckDB statements of the cluster jobs, by transitive closure
with a recursive query (fine for test-sized graphs, quadratic per component)."""

from __future__ import annotations

from .duckdb_sql import PAIRS_CTE, _ipv4


def _components(nodes_and_edges: str) -> str:
    return (
        "WITH RECURSIVE "
        + nodes_and_edges
        + """,
both_ways AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.b FROM reach r JOIN both_ways e ON r.other = e.a
),
labels AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT node AS user_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels"""
    )


IDENTITY_CLUSTERS_SQL = _components(
    """
nodes AS (SELECT user_id AS node FROM users_raw UNION SELECT user_id FROM tracks WHERE user_id IS NOT NULL),
edges AS (
  SELECT a.user_id AS a, b.user_id AS b FROM users_raw a JOIN users_raw b
    ON a.email = b.email AND a.user_id < b.user_id
  UNION
  SELECT a.user_id, b.user_id FROM (SELECT DISTINCT anonymous_id, user_id FROM tracks WHERE user_id IS NOT NULL) a
  JOIN (SELECT DISTINCT anonymous_id, user_id FROM tracks WHERE user_id IS NOT NULL) b
    ON a.anonymous_id = b.anonymous_id AND a.user_id < b.user_id
)"""
)

HOUSEHOLD_CLUSTERS_SQL = _components(
    PAIRS_CTE
    + f""",
ua AS (SELECT DISTINCT user_id, {_ipv4("ip")} AS ipv4 FROM resolved),
homes AS (SELECT ipv4 FROM ua WHERE ipv4 IS NOT NULL GROUP BY ipv4 HAVING count(DISTINCT user_id) <= 20),
nodes AS (SELECT DISTINCT user_id AS node FROM resolved),
edges AS (
  SELECT a.user_id AS a, b.user_id AS b FROM ua a JOIN ua b ON a.ipv4 = b.ipv4 AND a.user_id < b.user_id
  WHERE a.ipv4 IN (SELECT ipv4 FROM homes)
)"""
)
