"""Cluster jobs against a transitive-closure statement in DuckDB, and the
components operator on small graphs built here, long chains and stars included."""

from __future__ import annotations

import pytest

from georeach.operators.components import connected_components
from georeach.plans import clusters, clusters_sql as sql

from conftest import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "fn,statement",
    [(clusters.identity_clusters, sql.IDENTITY_CLUSTERS_SQL), (clusters.household_clusters, sql.HOUSEHOLD_CLUSTERS_SQL)],
    ids=["identity_clusters", "household_clusters"],
)
def test_clusters_match_transitive_closure(spark, folder, fn, statement):
    root = data_dir(folder)
    assert_same_rows(fn(spark, root), duckdb_rows(root, statement))


def _brute_force(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return sorted((n, min(g), len(g)) for g in groups.values() for n in g)


def test_components_on_chain_star_and_isolated_nodes(spark):
    # A long chain labelled against its order, a star with a big hub, a
    # self-loop, a repeated edge and isolated nodes.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(0, 60)][::-1]
    star = [("h", f"s{i:02d}") for i in range(40)]
    extra = [("x1", "x1"), ("y1", "y2"), ("y2", "y1")]
    edges = chain + star + extra
    nodes = sorted({n for e in edges for n in e} | {"lonely", "zz"})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "user_id string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert sorted(tuple(r) for r in got.collect()) == _brute_force(nodes, edges)
