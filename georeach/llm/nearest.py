"""Exact top-k search by multi-resolution segment statistics.

Each vector is cut into segments; a segment's mean and deviation bound its
share of any inner product from above (equally, the distance from below):
<q, v> <= length * (mean_q * mean_v + dev_q * dev_v), summed over segments.
Bounds from few, long segments are cheap and weed out most vectors where the
data allow it; finer segments follow, and what survives is compared exactly.

Queries and vectors are dealt into blocks, and each task compares one block of
each, so neither side is ever held whole.
"""

from __future__ import annotations

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import saved, table

K = 20
QUERY_EVERY = 20
SCALE = 64
EXACT = 1 << 53  # sums of doubles are exact up to here
LONG = (1 << 63) - 1
LEVELS = (4, 16)  # segments, coarse to fine
QUERY_BLOCK, VECTOR_BLOCK = 2048, 8192
STEP = 256  # queries compared at a time within a task


def quantized(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) with v = floor(64 x) of each component, held within the range of a long.

    Vectors that are null or hold null or non-finite components, and rows
    without an id, take no part. Of rows that repeat an id the smallest vector counts.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    good = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite)
    return good.select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * SCALE)).alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as rows of numbers; shorter vectors count as filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations by segment, scaled so that their inner product bounds that of the vectors."""
    length = -(-x.shape[1] // segments)
    cut = np.pad(x, ((0, 0), (0, length * segments - x.shape[1]))).reshape(len(x), segments, length)
    return np.concatenate([cut.mean(axis=2), cut.std(axis=2)], axis=1) * np.sqrt(length)


def best_of_block(q_ids: np.ndarray, q: np.ndarray, v_ids: np.ndarray, v: np.ndarray, k: int) -> list[tuple]:
    """(query, vector, score) of each query's k best vectors in a block; ties go to the smaller id."""
    order = np.argsort(v_ids)
    v_ids, whole_q, whole_v = v_ids[order], q, v[order]
    q, v = q.astype(float), whole_v.astype(float)
    # No product of doubles is farther from the true one than this share of the vectors' lengths.
    rounding = 2.0**-50 * q.shape[1] * np.sqrt((q * q).sum(axis=1)) * np.sqrt((v * v).sum(axis=1)).max(initial=0)
    exact = np.abs(q).max(initial=0) * np.abs(v).max(initial=0) * q.shape[1] < EXACT
    stats = [(statistics(q, s), statistics(v, s)) for s in LEVELS]
    out = []
    for at in range(0, len(q), STEP):
        rows, ids = q[at : at + STEP], q_ids[at : at + STEP]
        bound = stats[0][0][at : at + STEP] @ stats[0][1].T
        # Any k real scores give a floor for the k-th best; promising vectors give a high one.
        # One more is taken, as the query itself may be among them.
        first = min(k + 1, len(v))
        likely = np.argpartition(-bound, first - 1, axis=1)[:, :first]
        floor = np.einsum("qd,qkd->qk", rows, v[likely]).min(axis=1, keepdims=True) if first == k + 1 else np.full((len(rows), 1), -np.inf)
        slack = 1e-6 + 1e-9 * np.abs(floor) + (0 if exact else 2 * rounding[at : at + STEP, None])
        alive = np.flatnonzero((bound >= floor - slack).any(axis=0))
        for fine_q, fine_v in stats[1:]:
            fits = fine_q[at : at + STEP] @ fine_v[alive].T >= floor - slack
            alive = alive[fits.any(axis=0)]
        scores = rows @ v[alive].T
        scores[ids[:, None] == v_ids[alive]] = -np.inf
        n = min(k, scores.shape[1])
        if not n:
            continue
        worst = np.partition(scores, -n, axis=1)[:, -n]
        for i, (row, least) in enumerate(zip(scores, worst, strict=True)):
            if not exact:
                # Whatever may be among the best is compared by exact products.
                near = np.flatnonzero(np.isfinite(row) & (row >= least - 2 * rounding[at + i]))
                products = [sum(map(operator.mul, whole_q[at + i].tolist(), whole_v[alive[j]].tolist())) for j in near]
                best = sorted(range(len(near)), key=lambda j: (-products[j], near[j]))[:n]
                held = [max(-LONG, min(LONG, products[j])) for j in best]
                out.append((np.full(len(best), ids[i]), v_ids[alive[near[best]]], np.array(held, np.int64)))
                continue
            above = np.flatnonzero(row > least)
            best = np.concatenate([above, np.flatnonzero(row == least)[: n - len(above)]])
            best = best[np.isfinite(row[best])]
            out.append((np.full(len(best), ids[i]), v_ids[alive[best]], row[best].astype(np.int64)))
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest inner products with other vectors.

    Scores are exact; those beyond the range of a long are given as the largest long.
    """
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    vector_blocks = -(-vectors.count() // VECTOR_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "v", block(query_blocks).alias("qb"), every(vector_blocks).alias("vb"))
    right = vectors.select("vec_id", "v", block(vector_blocks).alias("vb"), every(query_blocks).alias("qb"))

    def compare(q: pa.Table, v: pa.Table) -> pa.Table:
        found = []
        if q.num_rows and v.num_rows:
            ids = lambda t: t.column("vec_id").to_numpy()
            found = best_of_block(ids(q), matrix(q.column("v"), width), ids(v), matrix(v.column("v"), width), k)
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = left.groupBy("qb", "vb").cogroup(right.groupBy("qb", "vb")).applyInArrow(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors most like each 20th one, among all others."""
    vectors = saved(quantized(table(spark, root, "embeddings")), "quantized-vectors")
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
