"""Building blocks on small rows made up for the test, odd values included:
NULL addresses and ZIPs, shared emails, quoted and encoded URL emails."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from georeach.operators import activity, audience, identity, purchases, sets, studies


def test_flags_are_true_or_null(spark):
    df = spark.createDataFrame(
        [("u1", "1.1.1.1", 4, "1.1.1.1", "07030", "07030"), ("u1", "2.2.2.2", 2, "1.1.1.1", None, "07030")],
        "user_id string, ip string, num_events long, signup_ip string, postal_code string, anchor_zip string",
    )
    out = studies.flag_same_postal_code(studies.flag_anchor_ip(df, "signup")).orderBy("ip").collect()
    assert [(r["signup_ip_flag"], r["signup_ip_events"]) for r in out] == [(True, 4), (None, None)]
    assert [(r["same_postal_code"], r["postal_code"]) for r in out] == [(True, "07030"), (None, "NULL")]


def test_user_total_and_distinct_user_counts(spark):
    df = spark.createDataFrame([("a", 2), ("a", 3), ("b", 1)], "user_id string, num_events long")
    totals = {r["user_id"]: r["all_events"] for r in studies.with_user_total(df).collect()}
    assert totals == {"a": 5, "b": 1}
    row = studies.count_users_where(df, {"busy": F.col("num_events") >= 2, "all": F.lit(True)}).first()
    assert (row["busy"], row["all"]) == (1, 2)


def test_url_identity_recovery_and_unidentified_rows(spark):
    # Made-up signup-flow URLs: quoted, percent-encoded with '+', and missing.
    steps = spark.createDataFrame(
        [
            (None, "https://x.test/c?a=1&userEmail=%22p%2Bq%40x.test%22"),
            (None, "https://x.test/c?userEmail=nobody%40x.test"),
            (None, "https://x.test/c#userEmail=p%2Bq%40x.test"),
        ],
        "user_id string, context_page_url string",
    )
    ids = spark.createDataFrame([("p+q@x.test", "u7")], "email string, user_id string")
    out = identity.resolve_user_ids_from_url(steps, ids, "context_page_url")
    assert sorted((r["user_id"] or "") for r in out.collect()) == ["", "", "u7"]
    assert identity.drop_unidentified(out).count() == 1
    emails = [r["url_email"] for r in purchases.with_url_param(steps).collect()]
    assert emails == ["p+q@x.test", "nobody@x.test", None]


def test_merge_event_counts_sums_known_users(spark):
    a = spark.createDataFrame([("u1", "1.1.1.1", 2), (None, "1.1.1.1", 5)], "user_id string, ip string, events long")
    parts = [activity.with_ipv4(a), activity.with_ipv4(a)]
    out = activity.merge_event_counts(parts).collect()
    assert [(r["user_id"], r["ipv4"], r["num_events"]) for r in out] == [("u1", 16843009, 4)]


def test_set_unions_and_member_rows(spark):
    x = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    y = spark.createDataFrame([("u2",), ("u3",)], "user_id string")
    assert sets.union_sources([x, y]).count() == 4
    assert sorted(r[0] for r in sets.union_audiences([x, y]).collect()) == ["u1", "u2", "u3"]
    assert sorted(r[0] for r in audience.member_ips(x, y).collect()) == ["u2"]
    anchors = spark.createDataFrame([("u2", "9.9.9.9")], "user_id string, anchor_ip string")
    assert studies.join_anchor(x, anchors).count() == 1


def test_ranks_of_a_user_with_many_addresses_match_a_plain_window(spark):
    # Made-up counts: one user with 300,000 addresses and many ties, and a few small users.
    hot = spark.range(300_000).select(
        F.lit("hot").alias("user_id"),
        F.concat_ws(".", F.lit("10"), F.shiftright("id", 16), F.shiftright("id", 8) % 256, F.col("id") % 256).alias("ip"),
        (F.col("id") % 7).alias("num_events"),
    )
    few = [("hot", None, 3), ("a", "1.1.1.1", 2), ("a", "1.1.1.2", 2), ("a", None, 2), ("b", "2.2.2.2", 1)]
    counts = activity.with_ipv4(hot.unionByName(spark.createDataFrame(few, "user_id string, ip string, num_events long"))).repartition(6)
    plain = F.row_number().over(Window.partitionBy("user_id").orderBy(*activity.rank_order()))
    want = counts.withColumn("num_events_rank", plain)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (8, 32):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            got = activity.rank_user_ips(counts)
            assert got.columns == want.columns
            assert got.count() == 300_005
            assert got.exceptAll(want).isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ipv6_addresses_of_one_user_spread_over_groups(spark):
    # Made-up addresses, and texts that are none.
    ips = [f"2001:db8:{i * 37:x}::{i:x}" for i in range(500)] + ["2001.1.1.1", "20", "20012zz", "20012a:1", "::1", "", None]
    counts = spark.createDataFrame([("u", ip, 1) for ip in ips], "user_id string, ip string, num_events long")
    assert counts.select(activity.group_prefix(F.col("ip"))).distinct().count() > 100
    want = counts.withColumn("num_events_rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*activity.rank_order())))
    assert activity.rank_user_ips(counts).exceptAll(want).isEmpty()


def test_purchase_first_leaves_out_buyers_whose_purchases_lie_elsewhere(spark):
    members = spark.createDataFrame([(u,) for u in "abcde"], "user_id string")
    # a bought inside, b outside, c at an unknown address; d never bought; e has no address; x is no member.
    bought = spark.createDataFrame([("a", 15), ("b", 99), ("b", 99), ("c", None), ("e", None), ("x", 99)], "user_id string, ipv4 long")
    busiest = spark.createDataFrame([(u, 12) for u in "abcdx"], "user_id string, ipv4 long")
    region = spark.createDataFrame([(10, 20), (12, 12)], "network_start_integer long, network_last_integer long")
    users = lambda df: sorted(r.user_id for r in df.collect())
    assert users(audience.member_audience(members, bought, busiest, region)) == ["a", "b", "c", "d"]
    assert users(audience.member_audience(members, bought, busiest, region, "purchase_first")) == ["a", "d"]
    assert users(audience.left_out_by_purchases(members, bought, busiest, region)) == ["b", "c"]
