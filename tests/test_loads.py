"""Loads and splits of the address tables, on small rows made up for the test."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from georeach.operators.range_join import LAST, START, geolocate

HEADER = ",".join(f"column_{i}" for i in range(14))


def _write(path, *lines):
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")
    return str(path)


def test_events_of_one_gateway_spread_over_join_partitions(spark):
    events = spark.range(4000).select(F.col("id").cast("string").alias("message_id"), F.lit(16777300).cast("long").alias("ipv4"))
    blocks = spark.createDataFrame([(16777216, 16777471, "07030"), (16777216, 16777727, "10001")], f"{START} long, {LAST} long, postal_code string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = geolocate(events, blocks, block_cols=["postal_code"], spread_by="message_id")
        assert found.columns == ["message_id", "ipv4", "postal_code", START, LAST]
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len({(r["message_id"], r["postal_code"]) for r in rows}) == len(rows) == 8000
    assert len({r["task"] for r in rows}) > 2


GOOD_LINE = "1.0.1.0/24,1.0.1.0,1.0.1.255,16777472,16777727,9,,,true,false,07030,40.5,-74.25,5"
