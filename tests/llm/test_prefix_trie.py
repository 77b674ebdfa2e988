"""The trie of conversations against one built turn by turn, over small made-up chats."""

from __future__ import annotations

import hashlib
import random

import pytest

from georeach.llm.prefix_trie import prefix_trie, with_end_digests

from .conftest import in_order

TURNS = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plain_trie(chats):
    """The same figures from a dictionary of prefixes; `chats` maps ids to lists of (role, text)."""
    members = {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out.append((min(convs), len(path), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return in_order(out)


def made_up_chats():
    rng = random.Random(11)
    chats = {}
    for conv in range(90):
        start = chats[rng.randrange(conv)][: rng.randint(0, 12)] if conv and rng.random() < 0.8 else []
        chats[conv] = start + [(rng.choice(["user", "assistant"]), rng.choice(["a", "é", "b c", ""])) for _ in range(rng.randint(0, 4))]
    chats |= {c: chats[7] + [("user", "again")] * 3 for c in range(100, 130)}  # many copies
    chats[200] = chats[100] + [("user", str(i)) for i in range(45)]
    chats[201] = chats[200][:-1]
    return chats


@pytest.mark.parametrize("shard_turns", [1_000_000, 40])
def test_trie_equals_a_plain_one(spark, shard_turns):
    chats = made_up_chats()
    rows = [(conv, i, role, text) for conv, turns in chats.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turnless = spark.createDataFrame([(c,) for c, turns in chats.items() if not turns], "conv_id long")
    nodes = with_end_digests(*prefix_trie(spark.createDataFrame(rows, TURNS), turnless, shard_turns))
    assert in_order(nodes.select(COLUMNS).collect()) == plain_trie(chats)


def test_odd_turns(spark):
    rows = [(1, 0, None, None), (1, None, "user", "first"), (2, 5, "user", "first"), (2, 5, "user", "first"), (None, 0, "user", "x"), (3, 0, "user", "é" * 100_000)]
    frame = spark.createDataFrame([(*r, "z") for r in rows], TURNS + ", depth string")
    chats = {1: [("user", "first"), ("", "")], 2: [("user", "first")] * 2, 3: [("user", "é" * 100_000)]}
    assert in_order(with_end_digests(*prefix_trie(frame)).select(COLUMNS).collect()) == plain_trie(chats)
    assert with_end_digests(*prefix_trie(frame.where("conv_id > 9"))).count() == 0
