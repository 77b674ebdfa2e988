"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB
connection over the same Parquet tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
import math
import os
import re
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "zip_source",
    "metro_cities",
    "ip_blocks",
    "users_raw",
    "tracks",
    "billing_customers",
    "web_action",
    "web_step",
    "ios_subscribe",
    "android_subscribe",
    "subscriptions",
    "user_signup_ip",
)


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="georeach-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("georeach-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: list[tuple]):
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(expected)
    if got != want:
        extra = [r for r in got if r not in want][:10]
        missing = [r for r in want if r not in got][:10]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}"
        )


def dealt_columns(df) -> list[tuple[str, set[str]]]:
    """For each shuffle of the plan, the keys that deal out its rows and the columns that these carry."""
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain("formatted")
    text = re.sub(r"#\d+L?", "", out.getvalue())
    found = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)", text)
    return [(keys, set(columns.split(", "))) for columns, keys in found]
