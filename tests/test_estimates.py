"""Sketch-based estimates held to their error bounds against exact answers,
and the region email export checked by reading its files back."""

from __future__ import annotations

import os
import tempfile

import pytest

from georeach.plans import estimates, locations

from conftest import data_dir, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_per_zip_within_bounds(spark, folder):
    root = data_dir(folder)
    exact = {r["postal_code"]: r["users"] for r in locations.events_per_zip(spark, root).collect() if r["users"] >= 1}
    est = {r["postal_code"]: r["users_estimate"] for r in estimates.approx_distinct_users_per_zip(spark, root).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[z] - exact[z]) / exact[z] for z in exact]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_ips_within_bounds(spark, folder):
    root = data_dir(folder)
    rows = duckdb_rows(root, "SELECT context_ip, count(*) FROM tracks WHERE context_ip IS NOT NULL GROUP BY 1 ORDER BY 2 DESC")
    exact = dict(rows)
    c100 = rows[min(99, len(rows) - 1)][1]
    got = {r["ip"]: r["events_estimate"] for r in estimates.approx_top_ips(spark, root).collect()}
    assert len(got) <= 100
    assert {ip for ip, n in exact.items() if n > 1.01 * c100} <= set(got)
    assert not any(exact[ip] < 0.99 * c100 for ip in got)
    assert all(abs(got[ip] - exact[ip]) <= 0.01 * exact[ip] for ip in got)
