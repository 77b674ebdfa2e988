"""Learned location jobs: whether a user lives in a region, and each user's
home ZIP, trained on the ZIPs of billing addresses.

Evidence is the ZIPs that a user's located events, purchases and signups
fall in, aggregated per (user, ZIP) with Spark joins and grouping. The
models are Spark MLlib logistic regressions on a few per-user or
per-(user, ZIP) shares, trained in the cluster. Users whose id ends in a
digit of `HOLDOUT_DIGITS` are never used for training, so quality can be
measured on them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import billing_postal_code
from ..operators.range_join import geolocate
from .common import DEFAULT_AREA, Inputs

HOLDOUT_DIGITS = ("0", "1")
SOURCES = ("event", "purchase", "signup")


def held_out(user_id: Column | str = "user_id") -> Column:
    """True for users kept out of training: id ending in one of `HOLDOUT_DIGITS`."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.substring(u, -1, 1).isin(*HOLDOUT_DIGITS)


def billing_zips(inp: Inputs) -> DataFrame:
    """Distinct (user_id, zip) of billing addresses, ZIPs cut at '-' and zero-padded."""
    return (
        inp.t.read("billing_customers", ["metadata_id", "address_postal_code"])
        .select(F.col("metadata_id").alias("user_id"), billing_postal_code("address_postal_code").alias("zip"))
        .where(F.col("user_id").isNotNull() & F.col("zip").isNotNull())
        .distinct()
    )


def zip_evidence(inp: Inputs) -> DataFrame:
    """(user_id, postal_code, event_n, purchase_n, signup_n): located activity per user and ZIP.

    Each source is counted per address before the range join, and an address
    counts once per ZIP even when two of its blocks share the ZIP.
    """
    zoned = inp.ip_location.where(F.col("postal_code").isNotNull())
    per_source = {
        "event": inp.resolved_pairs.select("user_id", "ipv4", F.col("pairs").alias("n")),
        "purchase": inp.account_purchases.groupBy("user_id", "ipv4").agg(F.count(F.lit(1)).alias("n")),
        "signup": inp.t.signups.groupBy("user_id", "ipv4").agg(F.count(F.lit(1)).alias("n")),
    }
    parts = []
    for name, rows in per_source.items():
        located = geolocate(rows.where(F.col("ipv4").isNotNull()), zoned, block_cols=["postal_code"])
        per_zip = located.select("user_id", "ipv4", "n", "postal_code").distinct().groupBy("user_id", "postal_code").agg(
            F.sum("n").alias("n")
        )
        parts.append(per_zip.select("user_id", "postal_code", *[(F.col("n") if s == name else F.lit(0)).alias(f"{s}_n") for s in SOURCES]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("user_id", "postal_code").agg(*[F.sum(f"{s}_n").cast("double").alias(f"{s}_n") for s in SOURCES])


def _with_shares(evidence: DataFrame) -> DataFrame:
    """Adds each source's share of the user's located activity (0 when the user has none)."""
    totals = evidence.groupBy("user_id").agg(*[F.sum(f"{s}_n").alias(f"{s}_total") for s in SOURCES])
    out = evidence.join(totals, "user_id")
    for s in SOURCES:
        out = out.withColumn(f"{s}_share", F.coalesce(F.try_divide(F.col(f"{s}_n"), F.col(f"{s}_total")), F.lit(0.0)))
    return out


def _fit_and_score(train: DataFrame, score: DataFrame, features: list[str]) -> DataFrame:
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(labelCol="label", maxIter=100, regParam=0.01)]).fit(train)
    return model.transform(score).withColumn("p", vector_to_array("probability")[1])


def in_region_model(spark: SparkSession, root: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Probability that each billing-labelled user lives in the region.

    Features are the shares of the user's located events, purchases and
    signups that fall in the region's ZIPs, whether the user's busiest event
    ZIP is a region ZIP, and which sources the user has at all. The label is
    1 when any billing ZIP is a region ZIP.
    """
    inp = Inputs(spark, root)
    region = inp.metro_zipcodes(area).select(F.col("postal_code").alias("rz")).distinct()
    ev = _with_shares(zip_evidence(inp)).join(region, F.col("postal_code") == F.col("rz"), "left")
    inside = F.col("rz").isNotNull()
    best_event_zip = F.max(F.struct(F.col("event_n"), inside.alias("in"))).alias("top")
    per_user = ev.groupBy("user_id").agg(
        *[F.sum(F.when(inside, F.col(f"{s}_share")).otherwise(0.0)).alias(f"{s}_in") for s in SOURCES],
        *[(F.max(f"{s}_total") > 0).cast("double").alias(f"has_{s}") for s in SOURCES],
        best_event_zip,
    ).withColumn("top_event_in", (F.col("top.in") & (F.col("top.event_n") > 0)).cast("double")).drop("top")
    labels = (
        billing_zips(inp)
        .join(region, F.col("zip") == F.col("rz"), "left")
        .groupBy("user_id")
        .agg(F.max(F.col("rz").isNotNull().cast("double")).alias("label"))
    )
    features = [*[f"{s}_in" for s in SOURCES], *[f"has_{s}" for s in SOURCES], "top_event_in"]
    rows = labels.join(per_user, "user_id", "left").fillna(0.0, subset=features)
    scored = _fit_and_score(rows.where(~held_out()), rows, features)
    return scored.select("user_id", F.col("p").alias("p_in_region"))


def home_zip_model(spark: SparkSession, root: str) -> DataFrame:
    """Each evidenced user's most likely home ZIP with its score.

    Every ZIP a user's activity falls in is a candidate. A logistic
    regression on the candidate's share of the user's events, purchases and
    signups, and whether it is the user's busiest event ZIP, learns from
    billing-labelled users whether a candidate is a billing ZIP; each user's
    highest-scoring candidate is taken with an aggregate (ties by ZIP text).
    Returns (user_id, postal_code, score, held_out).
    """
    inp = Inputs(spark, root)
    ev = _with_shares(zip_evidence(inp))
    top = ev.groupBy("user_id").agg(F.max("event_n").alias("top_n"))
    cand = ev.join(top, "user_id").withColumn(
        "is_top_event", ((F.col("event_n") == F.col("top_n")) & (F.col("event_n") > 0)).cast("double")
    )
    truth = billing_zips(inp).select("user_id", F.col("zip").alias("postal_code"), F.lit(1.0).alias("label"))
    labelled_users = truth.select("user_id").distinct()
    features = [*[f"{s}_share" for s in SOURCES], "is_top_event"]
    train = (
        cand.join(labelled_users, "user_id", "left_semi")
        .join(truth, ["user_id", "postal_code"], "left")
        .fillna(0.0, subset=["label"])
        .where(~held_out())
    )
    scored = _fit_and_score(train, cand, features)
    best = scored.groupBy("user_id").agg(F.min(F.struct((-F.col("p")).alias("neg_p"), F.col("postal_code"))).alias("b"))
    return best.select(
        "user_id", F.col("b.postal_code").alias("postal_code"), (-F.col("b.neg_p")).alias("score"), held_out().alias("held_out")
    )
