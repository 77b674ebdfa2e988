"""Clusters against plain k-means in Python's integers, on made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from georeach.llm import centroids

from .conftest import in_order

EMBEDDINGS = "vec_id long, embedding array<float>, label int, cluster string"


def plain_clusters(rows, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((far(v, c), j) for j, c in enumerate(centres))[::-1]
    for _ in range(rounds):
        own = [nearest(v)[0] for _, v in kept]
        groups = [[v for (_, v), o in zip(kept, own, strict=True) if o == j] for j in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centres, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = lambda j: sum(d for _, o, d in found if j in (o, None))
    return in_order((i, j, d, inertia(j), inertia(None), hashlib.sha256(",".join(map(str, centres[j])).encode()).hexdigest()) for i, j, d in found)


@pytest.mark.parametrize("scale", [1, 40_000])  # doubles are not exact for the larger vectors
def test_clusters_equal_plain_k_means(spark, tables, scale):
    rng = np.random.default_rng(12)
    middle = rng.normal(0, 0.2, (12, 64))
    rows = [(i, (scale * (middle[i % 12] + rng.normal(0, 0.12, 64))).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 420)]  # one very common vector
    rows += [(500, None), (501, [0.1] * 63), (502, [None] + [0.1] * 63), (503, [float("nan")] * 64), (504, [float("inf")] * 64), rows[5]]
    root = tables(embeddings=([(*r, 0, "x") for r in rows], EMBEDDINGS))
    assert in_order(centroids.vector_clusters(spark, root).collect()) == plain_clusters(rows)


def test_few_or_no_vectors(spark, tables):
    rows = [(1, [0.5] * 64), (2, [-0.5] * 64)]
    root = tables(embeddings=([(*r, 0, "x") for r in rows], EMBEDDINGS))
    assert in_order(centroids.vector_clusters(spark, root).collect()) == plain_clusters(rows)


def test_no_vectors(spark, tables):
    assert centroids.vector_clusters(spark, tables(embeddings=([], EMBEDDINGS))).count() == 0


def test_bounds_spare_most_vectors_a_rescan(monkeypatch):
    rng = np.random.default_rng(5)
    v = (1000 * (np.repeat(rng.normal(0, 1, (4, 64)), 50, axis=0) + rng.normal(0, 0.1, (200, 64)))).astype(np.int64)
    first = v[::50].astype(object)
    state = centroids.reassigned(v, None, first[None])
    compared = []
    real = centroids.distances
    monkeypatch.setattr(centroids, "distances", lambda v, c: compared.append(len(v)) or real(v, c))
    # The centroids come back to where they were: their drifts add up, their displacement does not.
    after = centroids.reassigned(v, state, np.stack([first, first + 400, first + 1]))
    assert (after["cluster"] == state["cluster"]).all() and sum(compared) < 20
