"""Learned location jobs held to held-out quality: users whose id ends in 0 or
1 are never trained on, and the scores are judged on them only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from georeach.plans import models

from conftest import data_dir


def _auc(pairs):
    pos = [p for y, p in pairs if y == 1]
    neg = [p for y, p in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_in_region_model_ranks_held_out_users(spark, folder):
    root = data_dir(folder)
    inp = models.Inputs(spark, root)
    region = inp.metro_zipcodes().select(F.col("postal_code").alias("zip")).distinct()
    labels = (
        models.billing_zips(inp)
        .join(region.withColumn("in", F.lit(1)), "zip", "left")
        .groupBy("user_id")
        .agg(F.max(F.coalesce("in", F.lit(0))).alias("label"))
    )
    got = models.in_region_model(spark, root)
    assert got.count() == labels.count() == got.select("user_id").distinct().count()
    rows = got.join(labels, "user_id").where(models.held_out()).collect()
    assert all(0.0 <= r["p_in_region"] <= 1.0 for r in rows)
    assert _auc([(r["label"], r["p_in_region"]) for r in rows]) >= 0.65


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_home_zip_model_beats_busiest_event_zip_on_held_out_users(spark, folder):
    root = data_dir(folder)
    inp = models.Inputs(spark, root)
    truth = models.billing_zips(inp).withColumnRenamed("zip", "postal_code")
    got = models.home_zip_model(spark, root).where(F.col("held_out"))
    labelled = got.join(truth.select("user_id").distinct(), "user_id", "left_semi")
    hits = labelled.join(truth, ["user_id", "postal_code"], "left_semi").count()
    ev = models.zip_evidence(inp)
    top = ev.groupBy("user_id").agg(F.min(F.struct((-F.col("event_n")).alias("k"), "postal_code")).alias("b")).select(
        "user_id", F.col("b.postal_code").alias("postal_code")
    )
    base = top.join(labelled.select("user_id"), "user_id", "left_semi").join(truth, ["user_id", "postal_code"], "left_semi").count()
    n = labelled.count()
    assert n > 0
    assert hits >= base
    assert hits / n >= 0.3
