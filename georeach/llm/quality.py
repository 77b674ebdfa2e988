"""Quality classifier trained on weak labels.

Several heuristic labellers vote on each document: good, bad, or no vote. No
labelled data is needed: expectation-maximisation finds how often each
labeller is right from how they agree (Dawid and Skene, 1979), counted over the
whole corpus. The posterior labels of a bounded sample then train a linear
scorer over hashed character n-grams and the votes themselves, which judges
every document, also those that few labellers vote on.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .language import slices
from .words import saved, table

GOOD, BAD, NONE = 1, 0, 2
TRAIN_DOCS = 8_000  # documents to train the scorer on; a hash of the text picks them
BUCKETS = 1 << 10
LABELLERS = 5
ROUNDS = 50
KEEP_ABOVE = 0.5

# Kinds of characters, by byte: the scorer sees a text's texture, in any language.
KINDS = np.full(256, 1, np.uint32)  # other letters
for kind, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b".,;:?'\"()-", b"!", b"|")):
    KINDS[list(members)] = kind + 2
KINDS[[b for b in range(128) if KINDS[b] == 1]] = 9  # other symbols


def labeller_votes(text: str) -> list[int]:
    """Votes of the labellers on one whole text; texts of under eight words get few votes."""
    words = text.split()
    n = len(words)
    if n < 8:
        return [NONE] * LABELLERS
    letters = max(1, sum(map(len, words)))
    capitals = sum(map(str.isupper, words)) / n
    symbols = sum(text.count(c) for c in "#$%&*<>=|\\^~{}[]") / letters
    repeats = sum(map(eq, words, words[1:])) / n
    bare = sum(not w[0].isalnum() and not w[-1].isalnum() for w in words) / n
    shouts = text.count("!") / n

    def vote(value: float, good: float, bad: float) -> int:
        return GOOD if value <= good else BAD if value >= bad else NONE

    return [vote(capitals, 0.1, 0.3), vote(symbols, 0.01, 0.06), vote(repeats, 0.1, 0.3), vote(bare, 0.03, 0.2), vote(shouts, 0.05, 0.25)]


def voted(docs: DataFrame) -> DataFrame:
    """(key, votes) of every row; `key` is a hash of the text, `votes` a digit per labeller."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            votes = ["".join(map(str, labeller_votes(t.as_py() or ""))) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("key"), pa.array(votes, pa.string())], ["key", "votes"])

    return docs.select(F.xxhash64("text").alias("key"), "text").mapInArrow(run, "key long, votes string")


def label_model(counts: dict[str, int]) -> dict[str, float]:
    """The probability that a document is good for each pattern of votes, from the patterns' counts.

    Good documents are one latent class, and each labeller's kind of junk is
    another, as most junk is of a kind that the other labellers rightly pass.
    Each class has its own rate of good and bad votes per labeller; not voting
    says nothing. The bad votes tell the classes apart at the start.
    """
    patterns = sorted(counts)
    votes = np.array([[int(v) for v in p] for p in patterns])
    n = np.array([counts[p] for p in patterns], float)
    seen = np.eye(3)[votes][:, :, :NONE]  # pattern, labeller, vote
    bad = (votes == BAD).astype(float)
    belongs = np.column_stack([bad.sum(axis=1) == 0, bad / np.maximum(1, bad.sum(axis=1, keepdims=True))])
    for _ in range(ROUNDS):
        rates = np.einsum("pc,plv->clv", n[:, None] * belongs, seen) + 0.02
        rates /= rates.sum(axis=2, keepdims=True)
        log = np.log(n @ belongs + 0.02) + np.einsum("plv,clv->pc", seen, np.log(rates))
        belongs = np.exp(log - log.max(axis=1, keepdims=True))
        belongs /= belongs.sum(axis=1, keepdims=True)
    return dict(zip(patterns, belongs[:, 0].tolist(), strict=True))


def textures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the four-character texture at every byte of all texts, and where each text starts."""
    encoded = [(" " + (t or "") + " ").encode() for t in texts.to_pylist()]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in encoded])])
    codes = KINDS[np.frombuffer(b"".join(encoded) + b"   ", np.uint8)]
    grams = codes[:-3] | codes[1:-2] << 4 | codes[2:-1] << 8 | codes[3:] << 12
    return (grams * np.uint32(2654435761)) >> np.uint32(22), starts


def vote_features(votes: list[int]) -> np.ndarray:
    """One place for each vote that each labeller can cast."""
    return np.eye(3)[votes].ravel()


def fitted_scorer(docs: DataFrame, train_docs: int = TRAIN_DOCS) -> tuple[np.ndarray, float]:
    """Weights and intercept of the linear scorer, from the documents alone."""
    votes = saved(voted(docs), "labeller-votes")
    counts = {r["votes"]: r["count"] for r in votes.groupBy("votes").count().collect()}  # at most 3^5 patterns
    if not counts:
        return np.zeros(BUCKETS + 3 * LABELLERS), 1.0
    good = label_model(counts)
    share = min(1.0, train_docs / sum(counts.values()))
    text_hash = F.xxhash64("text")
    sample = docs.select("text").where(F.pmod(text_hash, F.lit(1 << 20)) < share * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1 << 20):
            grams, starts = textures(b.column("text"))
            votes = [labeller_votes(t.as_py() or "") for t in b.column("text")]
            shares = [np.bincount(grams[a:z], minlength=BUCKETS) / (z - a) * 100 for a, z in zip(starts, starts[1:])]
            rows = [np.concatenate([x, vote_features(v)]) for x, v in zip(shares, votes)]
            labels = [good.get("".join(map(str, v)), 0.5) for v in votes]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.float64())], ["x", "good"])

    posterior = sample.mapInArrow(run, "x array<double>, good double")
    # A document counts as good and as bad, weighted by how likely each is.
    both = posterior.select(array_to_vector("x").alias("x"), F.inline(F.array(*[F.struct(F.lit(y).alias("label"), w.alias("weight")) for y, w in ((1.0, F.col("good")), (0.0, 1 - F.col("good")))])))
    both = saved(both.where("weight > 0.01"), "weak-labels")
    if both.select("label").distinct().count() < 2:
        return np.zeros(BUCKETS + 3 * LABELLERS), 1.0 if both.where("label = 1").count() or both.isEmpty() else -1.0
    model = LogisticRegression(featuresCol="x", weightCol="weight", regParam=1e-3, maxIter=60).fit(both)
    return model.coefficients.toArray(), model.intercept


def scored(docs: DataFrame, column: str = "quality_score") -> DataFrame:
    """`docs` with each whole text's probability of good quality.

    Texts without a character score 1: there is nothing to reject them for.
    """
    weights, intercept = fitted_scorer(docs.select("text"))
    names = docs.columns
    schema = docs.select(*names, F.lit(0.0).alias(column)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            grams, starts = textures(b.column("text"))
            votes = np.array([vote_features(labeller_votes(t.as_py() or "")) for t in b.column("text")])
            mean = np.add.reduceat(weights[grams], starts[:-1]) / np.diff(starts) * 100 + votes @ weights[BUCKETS:]
            score = np.where(np.diff(starts) > 2, 1 / (1 + np.exp(-np.clip(mean + intercept, -50, 50))), 1.0)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(score)], [*names, column])

    return docs.mapInArrow(run, schema)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The score of every document, and whether it is good enough to keep."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return scored(docs).select("doc_id", "quality_score", (F.col("quality_score") >= KEEP_ABOVE).alias("keep"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, all columns unchanged."""
    return scored(docs, "_quality").where(F.col("_quality") >= KEEP_ABOVE).select(*docs.columns)
