"""Jobs over the order of events against independent statements, and their edges on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from georeach.operators import identity_in_time, residence
from georeach.plans import histories, histories_sql as sql

from conftest import assert_same_rows, data_dir, dealt_columns, duckdb_rows

NAMES = ["anonymous_event_attribution", "membership_purchase_match", "impossible_travel", "home_zip_history", "block_zip_inference"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    want = duckdb_rows(root, getattr(sql, name.upper() + "_SQL"))
    assert want
    assert_same_rows(getattr(histories, name)(spark, root), want)


DAY = dt.datetime(2024, 3, 1)
at = lambda hours: DAY + dt.timedelta(hours=hours)


def test_purchases_match_up_to_a_week_away_and_ties_go_to_the_earlier(spark):
    week = 168
    starts = [(1, "edge", at(0)), (2, "late", at(0)), (3, "tie", at(10)), (4, "nothing", at(0)), (5, "both", at(0)), (5, "both", at(0))]
    # Made-up purchases around those starts.
    bought = [("edge", at(week), "a"), ("late", at(week) + dt.timedelta(microseconds=1), "b"), ("tie", at(9), None), ("tie", at(9), "d"), ("tie", at(11), "c"), ("both", at(-100), "e"), ("both", at(99), None)]
    subs = spark.createDataFrame([(i, u, "web", t) for i, u, t in starts], "subscription_id long, user_id string, source string, merged_sub_start_time timestamp_ntz")
    got = identity_in_time.matched_purchases(subs, spark.createDataFrame(bought, "user_id string, timestamp timestamp_ntz, ip string")).collect()
    assert sorted((r.user_id, r.purchase_time, r.ip) for r in got) == [
        ("both", at(99), None), ("both", at(99), None), ("edge", at(week), "a"), ("late", None, None), ("nothing", None, None), ("tie", at(9), "d")
    ]


def test_moves_at_one_instant_and_through_an_unplaced_address(spark):
    blocks = spark.createDataFrame(
        [("9.0.0.0/16", 150994944, 151060479, 0.0, 0.0, 5), ("9.0.1.0/24", 150995200, 150995455, 0.0, 1.0, 5), ("9.0.2.0/24", 150995456, 150995711, None, None, 5)],
        "network string, network_start_integer long, network_last_integer long, latitude double, longitude double, accuracy_radius long",
    )
    # The smaller block counts; one without coordinates does not. One degree is 111 km.
    rows = [("m1", "9.0.0.7", 0), ("m2", "9.0.1.7", 0), ("m2", "9.0.1.7", 0), ("m3", "9.0.2.7", 0.05), ("m4", "9.0.1.9", 1), ("m5", "8.8.8.8", 1), ("m6", "9.0.3.1", 1.1)]
    tracks = spark.createDataFrame([(m, "u", at(t), ip) for m, ip, t in rows], "message_id string, user_id string, timestamp timestamp_ntz, context_ip string")
    got = {r.message_id: (r.previous_message_id, round(r.distance_km), r.seconds) for r in identity_in_time.impossible_moves(tracks, blocks).collect()}
    assert got == {"m2": ("m1", 111, 0.0), "m3": ("m2", 111, 180.0), "m6": ("m4", 111, 360.0)}


def test_redelivered_messages_are_dropped_without_a_shuffle_of_their_own(spark):
    # A negative radius is made up; with it even two events at one place and time would count as a move.
    blocks = spark.createDataFrame(
        [("9.0.0.0/24", 150994944, 150995199, 0.0, 0.0, -5), ("9.0.1.0/24", 150995200, 150995455, 0.0, 9.0, None)],
        "network string, network_start_integer long, network_last_integer long, latitude double, longitude double, accuracy_radius long",
    )
    rows = [("m1", "9.0.0.7", 0)] * 3 + [("m2", "9.0.1.7", 0.5)] * 2 + [("m3", None, 0.6), (None, "9.0.0.7", 0.7), (None, "9.0.0.7", 0.7)]
    tracks = spark.createDataFrame([(m, "u", at(t), ip) for m, ip, t in rows], "message_id string, user_id string, timestamp timestamp_ntz, context_ip string")
    moves = identity_in_time.impossible_moves(tracks, blocks)
    assert sorted((str(r.message_id), r.previous_message_id, r.seconds) for r in moves.collect()) == [("None", "m2", 720.0), ("m2", "m1", 1800.0)]
    assert not [keys for keys, _ in dealt_columns(moves) if "message_id" in keys]


def test_homes_join_over_months_without_visits(spark):
    visits = [("u", "2", 1, 5), ("u", "1", 1, 5), ("u", "1", 4, 2), ("u", "2", 5, 9), ("u", "1", 6, 1), ("v", "3", 1, 1)]
    frame = spark.createDataFrame([(u, z, dt.date(2024, m, 1), n) for u, z, m, n in visits], "user_id string, postal_code string, month date, messages long")
    got = sorted((r.user_id, r.postal_code, r.valid_from.month, r.valid_to and r.valid_to.month, r.events) for r in residence.home_periods(frame).collect())
    assert got == [("u", "1", 1, 5, 7), ("u", "1", 6, None, 1), ("u", "2", 5, 6, 9), ("v", "3", 1, None, 1)]
