"""Exact k-means clustering with ns-bounds.

Every vector keeps the round in which its distances to all centroids were last
worked out, the distance to its own centroid then, and the least to any other.
The centroids of all rounds are kept as well, so the bounds are loosened by how
far the centroids have come since that round in a straight line, the norm of
the total displacement, and not by the sum of their drifts, which is larger
(Newling and Fleuret, "Fast K-Means with Accurate Bounds", ICML 2016). If the
loosened bounds cannot part the own centroid from the others, the vector is
compared with all centroids again.

Vectors and sums are integers, so neither the order of rows nor the number of
tasks changes a result. Vectors lie in blocks, one row each. The state of a
round is cached on memory and disk; a lost part is worked out again from the
blocks in the shared folder and the history of centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import saved, table

DIMENSIONS = 64
SCALE = 1024  # steps of a component's unit
CLUSTERS = 8
ROUNDS = 10
SEED = 3
BLOCK_NUMBERS = 1 << 18  # components in a block
EXACT = 1 << 53  # doubles are exact up to here
LARGEST = (1 << 63) - 1

STATE = np.dtype([("cluster", "i4"), ("round", "i4"), ("upper", "f8"), ("lower", "f8")])
BLOCK_FIELDS = "ids array<bigint>, v binary, state binary, sums array<decimal(38,0)>"


def fixed_point(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, v) with v = floor(scale * x) for each component.

    Vectors take no part if they are null, have another number of components,
    or hold one that is null, not finite or beyond the range of a long.
    """
    scaled = lambda c: c.cast("double") * scale
    fits = F.forall("embedding", lambda c: F.coalesce(F.abs(scaled(c)) < float(1 << 62), F.lit(False)))
    good = vectors.where((F.size("embedding") == dimensions) & fits)
    return good.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda c: F.floor(scaled(c))).alias("v"))


def by_seed(vec_id: Column, seed: int) -> Column:
    """A random but repeatable order of vectors."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), vec_id.cast("string")), 256)


def in_blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, BLOCK_NUMBERS // dimensions)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            v = part.column("v").flatten().to_numpy()
            narrow = v.astype(np.int32)
            v = narrow if (narrow == v).all() else v
            columns = [pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())), pa.array([v.tobytes()]), pa.nulls(1, pa.binary()), pa.nulls(1, pa.list_(pa.decimal128(38, 0)))]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "v", "state", "sums"])


def distances(v: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids; Python's integers serve where doubles would round."""
    most = max(int(np.abs(v).max(initial=0)), max(map(abs, centroids.flat), default=0))
    if 4 * most * most * v.shape[1] < EXACT:
        x, c = v.astype(float), centroids.astype(float)
        return (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)
    x = v.astype(object)
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids.astype(object)], axis=1)


def reassigned(v: np.ndarray, state: np.ndarray | None, history: np.ndarray) -> np.ndarray:
    """The state of vectors after comparison with the newest centroids; `history` holds those of all rounds."""
    now = len(history) - 1
    rescan = np.arange(len(v))
    if state is None:
        state = np.zeros(len(v), STATE)
    else:
        state = state.copy()
        moved = np.sqrt(((history[now] - history).astype(float) ** 2).sum(axis=2))  # since each round, by centroid
        others = np.where(np.eye(moved.shape[1], dtype=bool), 0, moved[:, None, :]).max(axis=2)
        since, own = state["round"], state["cluster"]
        # The margin covers the rounding of the roots.
        sure = (state["upper"] + moved[since, own]) * (1 + 1e-9) + 1e-6 < state["lower"] - others[since, own]
        rescan = np.flatnonzero(~sure)
    if len(rescan):
        d = distances(v[rescan], history[now])
        own = d.argmin(axis=1)  # the first of equals
        nearest = d[np.arange(len(d)), own].astype(float)
        d = d.astype(float)
        d[np.arange(len(d)), own] = np.inf
        state["cluster"][rescan], state["round"][rescan] = own, now
        state["upper"][rescan], state["lower"][rescan] = np.sqrt(nearest), np.sqrt(d.min(axis=1))
    return state


def numbers(row: dict, dimensions: int) -> np.ndarray:
    width = len(row["v"]) // (len(row["ids"]) * dimensions)
    return np.frombuffer(row["v"], f"i{width}").reshape(-1, dimensions).astype(np.int64)


def next_round(batches: Iterator[pa.RecordBatch], history: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks with their new state, and the count and sum of the vectors of each cluster."""
    k, dimensions = history.shape[1:]
    for batch in batches:
        states, sums = [], []
        for row in batch.to_pylist():
            v = numbers(row, dimensions)
            state = reassigned(v, row["state"] and np.frombuffer(row["state"], STATE), history)
            total = []
            for j in range(k):
                members = v[state["cluster"] == j]
                wide = np.abs(members).max(initial=0) >= LARGEST // (len(members) + 1)
                total += [len(members), *(members.astype(object) if wide else members).sum(axis=0).tolist()]
            states.append(state.tobytes())
            sums.append(total)
        columns = [batch.column("ids"), batch.column("v"), pa.array(states, pa.binary()), pa.array(sums, pa.list_(pa.decimal128(38, 0)))]
        yield pa.RecordBatch.from_arrays(columns, ["ids", "v", "state", "sums"])


def members(batches: Iterator[pa.RecordBatch], history: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(vec_id, cluster, distance) of every vector."""
    for batch in batches:
        for row in batch.to_pylist():
            v = numbers(row, history.shape[2])
            own = reassigned(v, row["state"] and np.frombuffer(row["state"], STATE), history)["cluster"]
            distance = np.zeros(len(v), np.int64)
            for j in np.unique(own):
                distance[own == j] = np.minimum(distances(v[own == j], history[-1][[j]])[:, 0], LARGEST).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(own), pa.array(distance)], ["vec_id", "cluster", "distance"])


def clusters(vectors: DataFrame, start: list[list[int]], rounds: int = ROUNDS) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) for every row of `vectors` (vec_id, v), and the final centroids.

    Each round moves every centroid to the floor of its vectors' mean; one
    without vectors stays. Ties go to the smaller cluster number. Distances are
    squared; those beyond the range of a long are given as the largest long.
    `start` holds at least one centroid. Only centroids, their counts and their sums reach
    the driver. Repeated rows count each time.
    """
    dimensions = len(start[0])
    state = saved(vectors.mapInArrow(lambda b: in_blocks(b, dimensions), BLOCK_FIELDS), "vector-blocks")
    history, before = np.array([start], object), None
    for _ in range(rounds):
        state = state.mapInArrow(lambda b, h=history: next_round(b, h), BLOCK_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
        total = dict(state.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect())
        if before:
            before.unpersist()
        before, moved = state, []
        for j, old in enumerate(history[-1].tolist()):
            at = j * (dimensions + 1)
            n = int(total.get(at, 0))
            moved.append([int(total[at + 1 + i]) // n for i in range(dimensions)] if n else old)
        history = np.concatenate([history, np.array([moved], object)])
    found = saved(state.mapInArrow(lambda b: members(b, history), "vec_id long, cluster int, distance long"), "vector-clusters")
    if before:
        before.unpersist()
    return found, history[-1].tolist()


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's cluster and squared distance, with the inertia of its cluster and of all, and a digest of its centroid.

    The vectors first in a random order by id are the first centroids; if there
    are fewer than CLUSTERS, there are fewer clusters, and without vectors no rows.
    """
    vectors = fixed_point(table(spark, root, "embeddings"))
    first = vectors.orderBy(by_seed(F.col("vec_id"), SEED).asc_nulls_last(), "v").limit(CLUSTERS).collect()
    fields = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).join(spark.createDataFrame([], fields), "cluster")
    found, centroids = clusters(vectors, [r["v"] for r in first])
    inertia = {r["cluster"]: int(r["d"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    rows = [(j, min(inertia[j], LARGEST), min(sum(inertia.values()), LARGEST), digest(centroids[j])) for j in sorted(inertia)]
    return found.join(spark.createDataFrame(rows, fields), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
