"""Erasing deleted accounts: what goes, what stays, and that all tables move together."""

from __future__ import annotations

import pytest

from georeach.plans import erasure

from conftest import assert_same_rows, data_dir, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, folder):
    root = data_dir(folder)
    assert_same_rows(erasure.erase_deleted_users(spark, root), duckdb_rows(root, erasure.ERASE_DELETED_USERS_SQL))
