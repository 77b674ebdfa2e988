"""Streaming and incremental jobs: final tables against independent DuckDB
statements, restarts from a checkpoint over feeds split into many files,
and days that change after they were merged."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from georeach.plans import core, incremental, streams, streams_sql as sql
from georeach.sources import batches
from georeach.streaming import jobs

from conftest import assert_same_rows, data_dir, duckdb_rows

FEEDS = ("tracks", "web_action", "web_step", "ios_subscribe", "android_subscribe")


def _split_feeds(src: str, dst: str, months: list[str]) -> None:
    """Copy each feed into a folder of one file per month of arrival, oldest first."""
    con = duckdb.connect()
    for name in FEEDS:
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        col = "received_at" if name == "tracks" else "timestamp"
        for i, m in enumerate(months):
            where = f"coalesce(strftime({col}, '%Y-%m'), '0000-00') = '{m}'"
            con.execute(
                f"COPY (SELECT * FROM read_parquet('{os.path.join(src, name + '.parquet')}') WHERE {where}) "
                f"TO '{os.path.join(folder, f'part-{i:04d}.parquet')}' (FORMAT PARQUET)"
            )


def _months(src: str) -> list[str]:
    rows = duckdb_rows(
        src,
        "SELECT DISTINCT m FROM (SELECT coalesce(strftime(received_at, '%Y-%m'), '0000-00') m FROM tracks "
        + "".join(
            f"UNION SELECT coalesce(strftime(timestamp, '%Y-%m'), '0000-00') FROM {f} " for f in FEEDS[1:]
        )
        + ") ORDER BY m",
    )
    return [r[0] for r in rows]


@pytest.fixture(scope="module")
def split_feeds():
    """The sf0.01 feeds split by month into two arrivals: the older half, then the rest."""
    src = data_dir("sf0.01")
    months = _months(src)
    half = len(months) // 2
    base = tempfile.mkdtemp(prefix="georeach-feeds-")
    first, full = os.path.join(base, "first"), os.path.join(base, "full")
    _split_feeds(src, first, months[:half])
    _split_feeds(src, full, months)
    return src, first, full, months[half:]


def _add_later_files(first: str, full: str, later_count: int, total: int) -> None:
    for name in FEEDS:
        for i in range(total - later_count, total):
            part = f"part-{i:04d}.parquet"
            with open(os.path.join(full, f"{name}.parquet", part), "rb") as fh:
                data = fh.read()
            with open(os.path.join(first, f"{name}.parquet", part), "wb") as fh:
                fh.write(data)


CASES = {
    "streaming_user_event_ip_counts": (streams.streaming_user_event_ip_counts, sql.STREAMING_USER_EVENT_IP_COUNTS_SQL),
    "streaming_top_ip": (streams.streaming_top_ip, sql.STREAMING_TOP_IP_SQL),
    "streaming_purchase_ip": (streams.streaming_purchase_ip, sql.STREAMING_PURCHASE_IP_SQL),
    "streaming_geolocate_events": (streams.streaming_geolocate_events, sql.STREAMING_GEOLOCATE_EVENTS_SQL),
    "streaming_daily_events_per_zip": (streams.streaming_daily_events_per_zip, sql.STREAMING_DAILY_EVENTS_PER_ZIP_SQL),
    "streaming_member_audience": (streams.streaming_member_audience, sql.STREAMING_MEMBER_AUDIENCE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_resumes_and_ends_equal_to_rebuild(spark, split_feeds, tmp_path_factory, name):
    src, first, full, later = split_feeds
    fn, statement = CASES[name]
    work = str(tmp_path_factory.mktemp(name))
    feeds = str(tmp_path_factory.mktemp(name + "-feeds"))
    for feed in FEEDS:
        os.makedirs(os.path.join(feeds, f"{feed}.parquet"))
    # First run: only the older files exist, several micro-batches of 3 files.
    for feed in FEEDS:
        for part in sorted(os.listdir(os.path.join(first, f"{feed}.parquet"))):
            with open(os.path.join(first, f"{feed}.parquet", part), "rb") as fh, open(
                os.path.join(feeds, f"{feed}.parquet", part), "wb"
            ) as out:
                out.write(fh.read())
    fn(spark, src, stream_root=feeds, max_files_per_trigger=3, work=work).count()
    # The rest arrives; the restarted stream resumes from its checkpoint.
    total = len(os.listdir(os.path.join(full, "tracks.parquet")))
    _add_later_files(feeds, full, len(later), total)
    result = fn(spark, src, stream_root=feeds, max_files_per_trigger=3, work=work)
    assert_same_rows(result, duckdb_rows(src, statement))
    # A third run with nothing new changes nothing.
    again = fn(spark, src, stream_root=feeds, max_files_per_trigger=3, work=work)
    assert_same_rows(again, duckdb_rows(src, statement))


def test_watermarked_counts_never_exceed_the_full_counts(spark, split_feeds, tmp_path):
    src, _, full, _ = split_feeds
    got = streams.watermarked_events_per_zip(spark, src, stream_root=full, max_files_per_trigger=2, work=str(tmp_path))
    exact = {(d, z): n for d, z, n in duckdb_rows(src, sql.STREAMING_DAILY_EVENTS_PER_ZIP_SQL)}
    rows = got.collect()
    assert rows
    assert len({(r["day"], r["postal_code"]) for r in rows}) == len(rows)
    assert all(r["events"] <= exact[(r["day"], r["postal_code"])] for r in rows)


@pytest.mark.parametrize("name, table", [("incremental_user_ip_counts", "user_event_ip_counts"), ("purchase_ip_upsert", "user_purchase_ip")])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_tables_equal_a_rebuild_and_a_rerun_writes_nothing(spark, tmp_path, name, table, folder):
    root = data_dir(folder)
    fn = getattr(incremental, name)
    statement = getattr(sql, name.upper() + "_SQL")
    for _ in range(2):
        assert_same_rows(fn(spark, root, work=str(tmp_path)), duckdb_rows(root, statement))
        assert len(os.listdir(tmp_path / table)) == 1


def test_days_that_gain_events_are_counted_anew_and_others_are_not_written(spark, tmp_path):
    # Made-up accounts and events for the test: a shared email, an event
    # without id or email, a repeated row, a NULL and a malformed address.
    root, work = str(tmp_path / "tables"), tmp_path / "work"
    users = [("u1", "a@x.test"), ("u2", "b@x.test"), ("u3", "b@x.test"), ("u4", None)]
    spark.createDataFrame(users, "user_id string, email string").write.parquet(f"{root}/users_raw.parquet")
    t = dt.datetime
    first = [
        ("u1", "10.0.0.1", None, t(2024, 1, 1, 9)),
        ("u1", "10.0.0.1", None, t(2024, 1, 1, 9)),
        (None, "10.0.0.2", "b@x.test", t(2024, 1, 2, 23, 59)),
        (None, "10.0.0.3", None, t(2024, 1, 3)),
        ("u4", None, None, None),
    ]
    later = [("u1", "10.0.0.01", "a@x.test", t(2024, 1, 2)), ("u2", "10.0.0.2", None, t(2024, 1, 2)), ("u2", "10.0.0.2", None, t(2024, 1, 4))]
    expected = [{"2024-01-01", "2024-01-02", "2024-01-03", "undated"}, {"2024-01-02", "2024-01-04"}, set()]
    for events, days in zip((first, later, []), expected, strict=True):
        frame = spark.createDataFrame(events, "user_id string, context_ip string, context_traits_email string, received_at timestamp_ntz")
        frame.coalesce(1).write.mode("append").parquet(f"{root}/tracks.parquet")
        before = set(os.listdir(work / "user_event_ip_counts")) if work.exists() else set()
        got = incremental.incremental_user_ip_counts(spark, root, work=str(work)).collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, core.user_event_ip_counts(spark, root).collect()), key=str)
        new = set(os.listdir(work / "user_event_ip_counts")) - before
        assert {d.partition("=")[2] for run in new for d in os.listdir(work / "user_event_ip_counts" / run) if "=" in d} == days


def test_batches_of_a_stopped_run_do_not_count(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = lambda *r: spark.createDataFrame(r, "n int, batch string, content string")
    assert batches.read_batches(spark, table, "n int").count() == 0
    batches.write_batches(rows((1, "a", "x"), (2, "b", "x")), table)
    batches.write_batches(rows((3, "b", "y")), table)
    (stopped,) = [run for run in os.listdir(table) if os.path.isdir(f"{table}/{run}/batch=b/content=y")]
    assert sorted(r.n for r in batches.read_batches(spark, table, "n int").collect()) == [1, 3]
    os.unlink(f"{table}/{stopped}/_SUCCESS")
    assert sorted(r.n for r in batches.read_batches(spark, table, "n int").collect()) == [1, 2]
    assert {k: v[0] for k, v in batches.stored_batches(spark, table).items()} == {"a": "x", "b": "x"}


def test_watermarked_counts_hold_every_event_in_time(spark, tmp_path):
    feed, out, log = (str(tmp_path / name) for name in ("feed", "out", "log"))
    ranges = spark.createDataFrame([("07030", 16777216, 16777471)], "postal_code string, network_start_integer long, network_last_integer long")
    # Made-up events: 40 of one gateway on the first day, some hours apart, then later days that move the watermark on.
    first = [("1.0.0.7", dt.datetime(2024, 1, 1, i % 24, i)) for i in range(40)]
    for batch in (first, [("1.0.0.7", dt.datetime(2024, 1, 10))], [("1.0.0.7", dt.datetime(2024, 1, 11))]):
        spark.createDataFrame(batch, "context_ip string, timestamp timestamp_ntz").coalesce(1).write.mode("append").parquet(feed)
        events = spark.readStream.schema("context_ip string, timestamp timestamp_ntz").parquet(feed)
        jobs.watermarked_zip_counts(events, ranges, out, log).awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(dt.date(2024, 1, 1), "07030", 40)]
