"""Language identification by mixture inference.

Each language has a model of hashed letter n-grams. A document is cut into
short segments, and expectation-maximisation finds the language proportions
that make its segments most likely. Languages are then taken out of the
mixture one by one as long as that costs less likelihood than the penalty for
keeping them (Lui, Lau and Baldwin, TACL 2014, share the mixture view). What
is left is the document's language set; the largest part names it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import table

BUCKETS = 1 << 16
SEGMENT = 64  # bytes of a segment
ROUNDS = 12
# Documents per language to fit on; a hash of the id picks them. More change the models little.
FIT_DOCS = 20_000
UNKNOWN = "und"

# ASCII characters that are no letters count as one kind of gap.
GAPS = np.arange(256, dtype=np.uint32)
GAPS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the four bytes at every place of all texts, lowered, and where each text starts.

    Every text is closed by a gap, so the n-grams of one hold nothing of the next but for three bytes of gap.
    """
    closed = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), "   ", "")
    encoded = [t.encode() for t in closed.to_pylist()]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in encoded])])
    codes = GAPS[np.frombuffer(b"".join(encoded) + b"   ", np.uint8)]
    grams = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    return (grams * np.uint32(2654435761)) >> np.uint32(16), starts


def slices(batches: Iterator[pa.RecordBatch], chars: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches in parts of bounded text, or single documents, so that long texts need little memory."""
    for b in batches:
        at, size = 0, 0
        for i, n in enumerate(pc.fill_null(pc.binary_length(b.column("text")), 0).to_pylist()):
            if i > at and size + n > chars:
                yield b.slice(at, i - at)
                at, size = i, 0
            size += n
        if b.num_rows > at:
            yield b.slice(at)


def fitted_models(labelled: DataFrame, fit_docs: int = FIT_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each n-gram bucket in each, from labelled (doc_id, text, lang)."""
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((BUCKETS, 0), np.float32)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, fit_docs / sizes[lang])])[F.col("lang")]
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        for b in slices(batches):
            grams, starts = hashed_ngrams(b.column("text"))
            which = np.array([languages.index(x) for x in b.column("lang").to_pylist()])
            for i in np.unique(which):
                own = np.repeat(which == i, np.diff(starts))
                totals[i] += np.bincount(grams[own], minlength=BUCKETS)
        i, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(bucket), pa.array(totals[i, bucket])], ["language", "bucket", "n"])

    counted = picked.select("text", "lang").mapInArrow(count, "language long, bucket long, n long")
    counts = np.full((BUCKETS, len(languages)), 0.5)
    for r in counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pylist():
        counts[r["bucket"], r["language"]] += r["n"]
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def proportions(logs: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most likely language proportions of each document, and their log-likelihood.

    `logs` has a row per segment, `first` the first segment of each document,
    `allowed` the languages each document may use.
    """
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(logs))))
    top = logs.max(axis=1, keepdims=True)
    likely = np.exp(logs - top)
    parts = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likely * parts[owner] + 1e-30 * allowed[owner]
        parts = np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), first)
        parts /= parts.sum(axis=1, keepdims=True)
    fit = np.log((likely * parts[owner]).sum(axis=1) + 1e-30) + top[:, 0]
    return parts, np.add.reduceat(fit, first)


def selected(logs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Proportions of each document over the language set that penalised likelihood selects."""
    segments = np.diff(np.append(first, len(logs)))
    penalty = 0.5 * np.log(segments + 1) + 1
    allowed = np.ones((len(first), logs.shape[1]), np.float32)
    parts, fit = proportions(logs, first, allowed)
    for _ in range(logs.shape[1] - 1):
        smallest = np.where(allowed > 0, parts, np.inf).argmin(axis=1)
        fewer = allowed.copy()
        fewer[np.arange(len(first)), smallest] = 0
        new_parts, new_fit = proportions(logs, first, fewer)
        drop = fit - new_fit < penalty
        allowed[drop], parts[drop], fit[drop] = fewer[drop], new_parts[drop], new_fit[drop]
        if not drop.any():
            break
    return parts


def with_languages(docs: DataFrame, languages: list[str], models: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score, languages) of every row.

    score is the share of the text in the predicted language; `languages` names
    the whole set. Texts that are null or have no letter are `und`, score 0.
    """
    schema = "doc_id long, lang_pred string, score double, languages string"
    known = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not languages:
        return known.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit("").alias("languages"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            grams, starts = hashed_ngrams(b.column("text"))
            per_doc = -(-np.diff(starts) // SEGMENT)
            first = np.concatenate([[0], np.cumsum(per_doc)[:-1]])
            cuts = np.repeat(starts[:-1] - first * SEGMENT, per_doc) + np.arange(per_doc.sum()) * SEGMENT
            logs = np.add.reduceat(models[grams], cuts)
            parts = selected(logs, first)
            best = parts.argmax(axis=1)
            letters = b.column("letters").to_numpy(zero_copy_only=False)
            name = [languages[i] if ok else UNKNOWN for i, ok in zip(best, letters)]
            score = np.clip(parts[np.arange(len(parts)), best], 0, 1) * letters
            sets = [",".join(x for x, p in zip(languages, row) if p > 0.01) if ok else "" for row, ok in zip(parts, letters)]
            columns = [b.column("doc_id"), pa.array(name, pa.string()), pa.array(score.astype(float)), pa.array(sets, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "languages"])

    return known.mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from models that never saw a fifth of them (held_out)."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    models = fitted_models(docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", "text", "lang"))
    return with_languages(docs, *models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
