"""Plan shape of the core jobs: no nested-loop or Cartesian join, no Python
evaluation, and column pruning down to the Parquet scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from georeach.plans import core, locations
from georeach.plans.common import Inputs

from conftest import data_dir, dealt_columns

BAD = re.compile(r"BroadcastNestedLoopJoin|CartesianProduct|BatchEvalPython|ArrowEvalPython")
JOBS = {
    "user_event_ip_counts": lambda spark, root: Inputs(spark, root).user_event_ip_counts,
    "user_top_ip": lambda spark, root: Inputs(spark, root).user_top_ip,
    "user_purchase_ip": lambda spark, root: Inputs(spark, root).user_purchase_ip,
    "purchase_agreement": core.purchase_agreement,
    "signup_majority": core.signup_majority,
    "member_emails": core.member_emails,
    "member_emails_purchase_first": core.member_emails_purchase_first,
    "geolocate_events": locations.geolocate_events,
    "events_per_zip": locations.events_per_zip,
}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_nested_loop_cartesian_or_python(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.01")))
    assert not BAD.findall(plan)


def test_event_scan_reads_only_the_columns_used(spark):
    plan = _plan(Inputs(spark, data_dir("sf0.01")).user_top_ip)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    tracks = [s for s in schemas if "context_ip" in s]
    assert tracks and all(set(c.split(":")[0] for c in s.split(",")) <= {"user_id", "context_ip", "context_traits_email"} for s in tracks)


def test_located_events_carry_no_address_text_and_meet_each_block_once(spark, tmp_path):
    # Made-up events: a repeated one, one without ids, and addresses that are unusable or in no block.
    events = [("a", "u", "1.0.1.7"), ("a", "u", "1.0.1.7"), (None, None, "1.0.1.255"), ("b", "u", "1.0.2.0"), ("c", "u", "01.0.1.7"), ("d", "u", None), ("e", "u", "9.9.9.9")]
    blocks = [("1.0.1.5/24", 7, "07030"), ("1.0.0.0/16", None, None), ("1.0.300.0/24", 8, "10001")]
    spark.createDataFrame(events, "message_id string, user_id string, context_ip string").write.parquet(str(tmp_path / "tracks.parquet"))
    spark.createDataFrame(blocks, "network string, geoname_id long, postal_code string").write.parquet(str(tmp_path / "ip_blocks.parquet"))
    located = locations.geolocate_events(spark, str(tmp_path))
    assert sorted((keys, sorted(columns)) for keys, columns in dealt_columns(located)) == [
        ("_ip_bucket", ["_ip_bucket", "geoname_id", "network", "network_last_integer", "network_start_integer", "postal_code"]),
        ("_ip_bucket", ["_ip_bucket", "ipv4", "message_id", "user_id"]),
    ]
    assert "ShuffledHashJoin" in _plan(located)
    small, large = ("1.0.1.5/24", "07030", 7), ("1.0.0.0/16", None, None)
    want = [(*e, n, *b) for e, n in zip(events[:3], (16777479, 16777479, 16777727)) for b in (small, large)] + [(*events[3], 16777728, *large)]
    assert sorted(map(tuple, located.collect()), key=str) == sorted(want, key=str)
