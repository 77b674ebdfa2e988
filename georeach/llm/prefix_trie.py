"""The prefix trie of conversations: which openings they share, and what sharing saves.

Every sequence of first turns is a node; conversations that begin with it are
its members. Conversations are dealt to shards by ranges of their turn
sequences, so that nearly every node lies whole within one shard. There the
turns become a matrix, one padded row of turn numbers for each conversation.
Once its rows are sorted (numpy's lexsort), a node of depth d starts where one
of the first d columns changes, and sums between such starts (reduceat) give
its figures, depth by depth. Only nodes on a shard's first and last row can
reach into another shard; they are put together afterwards.

Long conversations are worked on a few columns at a time, so one of them does
not widen the rows of all others. A conversation is one row of 24 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import saved

SHARD_TURNS = 1_000_000  # turns that one task holds
COLUMNS = 8  # turns compared at a time

PART_FIELDS = (
    "conv_id long, depth long, parent_conv_id long, key binary, parent_key binary, n_convs long, n_children long, n_leaves long, "
    "last_bytes long, saved_bytes long, ends array<bigint>"
)
NODE_FIELDS = "key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"


@dataclass
class Level:
    """The nodes of one depth within a shard, in the order of its rows."""

    place: np.ndarray  # the node's first row
    conv: np.ndarray  # smallest member
    parent: np.ndarray  # number within the level above
    n: np.ndarray  # members
    last_bytes: np.ndarray  # size of the node's last turn
    n_ends: np.ndarray  # members that end here; they come first among its rows
    ends: np.ndarray
    keys: dict[int, bytes]  # of the nodes that may reach into another shard


def levels(conv: np.ndarray, lengths: np.ndarray, turns: np.ndarray, sizes: np.ndarray) -> list[Level]:
    """All nodes of some conversations, depth by depth.

    `turns` holds a row of two big numbers for each turn, conversation after
    conversation, and `sizes` the bytes of each turn.
    """
    n = len(conv)
    changes = lambda x: np.concatenate([[True], (x[1:] != x[:-1]).any(axis=1)]) if len(x) else np.zeros(0, bool)
    order = np.lexsort((turns[:, 1], turns[:, 0]))
    number = np.empty(len(turns), np.int32)  # turns by their rank; 0 fills up short rows
    number[order] = np.cumsum(changes(turns[order]))
    offset = np.cumsum(lengths) - lengths

    rows = np.argsort(conv, kind="stable")  # the conversation in each place
    group, node = np.zeros(n, np.int64), np.zeros(n, np.int64)  # of each place: where its node starts, and the node's number
    at_root = lengths[rows] == 0
    one = np.zeros(1, np.int64)
    out = [Level(one, conv.min(keepdims=True), one, one + n, one, at_root.sum(keepdims=True), conv[rows[at_root]], {0: b""})]
    places = np.arange(n)
    for first in range(0, int(lengths.max()), COLUMNS):
        # Of equal openings, those that end here come first.
        rows[places] = rows[places][np.lexsort((lengths[rows[places]] > first, group[places]))]
        places = places[lengths[rows[places]] > first]
        mine = rows[places]
        columns = np.arange(first, min(first + COLUMNS, int(lengths[mine].max())))
        filled = columns < lengths[mine][:, None]
        matrix = np.where(filled, number[np.where(filled, offset[mine][:, None] + columns, 0)], 0)
        order = np.lexsort((*matrix.T[::-1], group[places]))
        rows[places] = mine = mine[order]
        starts = np.empty((len(mine), len(columns)), bool)
        starts[0], starts[1:] = True, matrix[order][1:] != matrix[order][:-1]
        starts[1:, 0] |= group[places][1:] != group[places][:-1]
        np.logical_or.accumulate(starts, axis=1, out=starts)
        for depth, new in zip(columns + 1, starts.T, strict=True):
            here = np.flatnonzero(lengths[mine] >= depth)
            own, at = mine[here], np.flatnonzero(new[here])
            count, above = np.diff(at, append=len(here)), out[-1]
            parent, last = node[places[here[at]]], offset[own[at]] + depth - 1
            place, ends = places[here[at]], lengths[own] == depth
            edge = np.flatnonzero((place == 0) | (place + count == n))
            keys = {int(i): hashlib.blake2b(above.keys[int(parent[i])] + turns[last[i]].tobytes(), digest_size=16).digest() for i in edge}
            out.append(Level(place, np.minimum.reduceat(conv[own], at), parent, count, sizes[last], np.add.reduceat(ends, at, dtype=np.int64), conv[own[ends]], keys))
            node[places[here]] = np.repeat(np.arange(len(at)), count)
        group[places] = places[np.maximum.accumulate(np.where(starts[:, -1], np.arange(len(mine)), 0))]
    return out


def parts(found: list[Level]) -> Iterator[pa.RecordBatch]:
    """The nodes as rows, deepest first, with the sums over their subtrees.

    A node with a key may go on in another shard. Its sums cover the nodes below
    it that have none, and leave out the node itself.
    """
    below = None  # leaves and savings of the level below, by parent
    for depth in range(len(found) - 1, -1, -1):
        level, above = found[depth], found[depth - 1] if depth else None
        size = len(level.place)
        children, leaves, savings = below or (np.zeros(size, np.int64),) * 3
        inner = np.ones(size, bool)
        inner[list(level.keys)] = False
        leaves = np.where(inner & (children == 0), 1, leaves)
        savings = savings + np.where(inner, (level.n - 1) * level.last_bytes, 0)
        if above:
            own = np.flatnonzero(inner)
            at = np.flatnonzero(np.diff(level.parent[own], prepend=-1))
            below = tuple(np.zeros(len(above.place), np.int64) for _ in range(3))
            for sums, values in zip(below, (np.ones(len(own), np.int64), leaves[own], savings[own]), strict=True):
                if len(own):
                    sums[level.parent[own[at]]] = np.add.reduceat(values, at)
            cut = np.isin(level.parent, list(above.keys))
            parent_key = [above.keys[int(p)] if c else None for p, c in zip(level.parent, cut, strict=True)] if cut.any() else [None] * size
            parent_conv = pa.array(above.conv[level.parent], mask=cut)
        else:
            parent_key, parent_conv = [None], pa.nulls(1, pa.int64())
        ends = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(level.n_ends)]), pa.int32()), pa.array(level.ends, pa.int64()))
        key = [level.keys.get(i) for i in range(size)]
        columns = [level.conv, np.full(size, depth), parent_conv, pa.array(key, pa.binary()), pa.array(parent_key, pa.binary()), level.n, children, leaves, level.last_bytes, savings, ends]
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [f.split()[0] for f in PART_FIELDS.split(", ")])


def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of the conversations (conv_id, turns, sizes) that one task holds."""
    held = [b for b in batches if b.num_rows]
    if held:
        t = pa.Table.from_batches(held).combine_chunks()
        sizes = t.column("sizes").combine_chunks()
        turns = np.frombuffer(b"".join(t.column("turns").to_pylist()), ">u8").astype(np.uint64).reshape(-1, 2)
        yield from parts(levels(t.column("conv_id").to_numpy(), np.diff(sizes.offsets.to_numpy()).astype(np.int64), turns, sizes.flatten().to_numpy()))


def joined_edges(edges: pa.Table) -> pa.Table:
    """Finish the sums of the nodes that reached over shards, from the deepest up. There are two for each shard and depth at most."""
    rows = sorted(edges.to_pylist(), key=lambda r: -r["depth"])
    by_key = {r["key"]: r for r in rows}
    for r in rows:
        r["n_leaves"] = r["n_leaves"] if r["n_children"] else 1
        r["saved_bytes"] += (r["n_convs"] - 1) * r["last_bytes"]
        parent = by_key.get(r["parent_key"])
        r["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += r["n_leaves"]
            parent["saved_bytes"] += r["saved_bytes"]
    names = [f.split()[0] for f in NODE_FIELDS.split(", ")]
    kinds = [pa.binary() if name == "key" else pa.int64() for name in names]
    return pa.table({name: pa.array([r[name] for r in rows], kind) for name, kind in zip(names, kinds, strict=True)})


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns, sizes): each conversation's turns in order, as 16 bytes each, and the bytes of their texts.

    `conversations` may name more conversations, which have no turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    name = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn"), role.alias("role"), name.alias("name"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    in_order = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("t"))
    # Names have one length, so that their concatenations sort as the sequences do.
    return in_order.select("conv_id", F.unhex(F.array_join("t.name", "")).alias("turns"), F.col("t.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of conversations (conv_id, turn, role, text), and where long lists of members end.

    A node is known by its smallest member and its depth. It has its parent's
    smallest member, its members, children and the leaves below it (itself, if
    childless), the bytes saved below and at it if each shared turn is kept
    once, and in `ends` the members that have no further turn. A few nodes have
    a `key` and no ends: the second table lists theirs, (key, ends), in parts.

    Null roles and texts count as empty, turns without a number come first, and
    turns of equal number are ordered by role and then by a digest of the text.
    Repeated rows are turns of their own. Rows without a conv_id take no part. Without
    conversations there are no nodes.
    """
    whole = saved(sequences(turns, conversations), "turn-sequences")
    total = whole.agg(F.sum(F.size("sizes"))).first()[0] or 0
    dealt = whole.repartitionByRange(total // shard_turns + 1, "turns", "conv_id")
    found = saved(dealt.mapInArrow(shard, PART_FIELDS), "trie-parts")

    at_edge = found.where(F.col("key").isNotNull())
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    edges = at_edge.groupBy("key").agg(F.min("conv_id").alias("conv_id"), *[F.first(c).alias(c) for c in ("depth", "parent_key", "last_bytes")], *sums)
    edges = saved(edges.groupBy(F.lit("all")).applyInArrow(joined_edges, NODE_FIELDS), "trie-edges")

    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("edge_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "key", "ends"]
    inner = found.where(F.col("key").isNull())
    under_edge = inner.where(F.col("parent_key").isNotNull()).join(parents, "parent_key").withColumn("parent_conv_id", F.col("edge_conv_id"))
    nodes = inner.where(F.col("parent_key").isNull()).select(columns).unionByName(under_edge.select(columns))
    return nodes.unionByName(edges.withColumn("ends", F.lit(None).cast("array<bigint>")).select(columns)), at_edge.where(F.size("ends") > 0).select("key", "ends")


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ends_sha256) over sorted (key, text) rows; the texts of a key are hashed one after the other and never joined."""
    key, digest = None, None
    out = lambda: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])
    for b in batches:
        for k, text in zip(b.column("key").to_pylist(), b.column("text").to_pylist(), strict=True):
            if digest is not None and k == key:
                digest.update(b",")
            else:
                if digest is not None:
                    yield out()
                key, digest = k, hashlib.sha256()
            digest.update(text.encode())
    if digest is not None:
        yield out()


def with_end_digests(nodes: DataFrame, long_ends: DataFrame) -> DataFrame:
    """`nodes` with ends_sha256, a digest of the comma-joined members that end at each node, instead of key and ends."""
    text = lambda: F.array_join(F.transform("ends", lambda c: c.cast("string")), ",")
    pieces = long_ends.select("key", F.col("ends")[0].alias("first"), text().alias("text")).repartition("key").sortWithinPartitions("key", "first")
    by_key = pieces.select("key", "text").mapInArrow(digests, "key binary, ends_sha256 string")
    none = F.sha2(F.lit(""), 256)
    short = nodes.where(F.col("key").isNull()).withColumn("ends_sha256", F.sha2(text(), 256))
    long = nodes.where(F.col("key").isNotNull()).join(by_key, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
    return short.unionByName(long).drop("key", "ends")
