"""From raw documents to a training mix, stage by stage.

Each stage works on all that its predecessor kept, written as Parquet and read
back: junk goes, one document of each near-duplicate group stays, documents
that hold benchmark passages go, secrets are masked, and the rest is sampled to
the target mix of sources, languages and topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from georeach.llm.decontamination import without_benchmark
from georeach.llm.mixing import mixed
from georeach.llm.quality import good_documents
from georeach.llm.secrets import redacted
from georeach.llm.simhash import without_near_duplicates
from georeach.llm.words import saved, table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redacted(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed(docs)


STAGES = [
    ("quality classifier", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secrets),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
