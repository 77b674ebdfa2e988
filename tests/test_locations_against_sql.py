"""Location jobs against independent DuckDB statements with bare BETWEEN
range joins, on the generated tables and on the copy with nulls, repeats
and repeated keys."""

from __future__ import annotations

import pytest

from georeach.plans import locations, locations_sql as sql

from conftest import assert_same_rows, data_dir, duckdb_rows

NAMES = [
    "members_by_zip",
    "users_missing_location",
    "user_location_best",
    "distinct_ip_locations",
    "unmapped_zip_rate",
    "signup_top_ip_match",
    "region_event_share",
    "users_within_radius",
    "member_trend",
    "billing_zip_agreement",
    "events_per_zip",
    "daily_purchases_by_zip",
    "user_ip_diversity",
    "users_multi_zip",
    "home_purchase_distance",
    "zip_centroids",
    "top_ip_drift",
    "proxy_event_share",
    "region_overlap",
    "signup_location_agreement",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_location_query_matches_sql(spark, name, folder):
    root = data_dir(folder)
    fn = getattr(locations, name)
    statement = getattr(sql, name.upper() + "_SQL")
    assert_same_rows(fn(spark, root), duckdb_rows(root, statement))
