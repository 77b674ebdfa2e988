"""Each query against an independent DuckDB statement of its result, on the
generated tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from georeach.plans import core

from conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_questions_over_published_tables_equal_recomputed(spark, folder):
    root = data_dir(folder)
    core.refresh_user_ip_tables(spark, root)
    for fn in (core.member_emails, core.member_emails_purchase_first, core.purchase_agreement, core.signup_majority):
        want = [tuple(r) for r in fn(spark, root).collect()]
        assert_same_rows(fn(spark, root, published=True), want)
