"""SimHash near-duplicates.

A text's fingerprint takes, bit by bit, the majority of its shingles' hashes
(Charikar, STOC 2002). To find fingerprints that differ in few bits without
comparing all of them, each is mapped to its bit counts in 32 segments of two
bits. The Manhattan distance of two such vectors is a lower bound of the
number of differing bits, so fingerprints within three bits have at least one
half of 16 segments whose counts are equal or differ by one in one segment.
Those half vectors are the cells of a grid; a range join looks up each cell
and its neighbours, and the real bits decide. Fingerprints that a cell's
representatives join already are not compared again, so a dense cloud of near
copies gives links in proportion to its size, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import star_edges
from .words import broadcast_upto, saved, table, text_key

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BROADCAST_ROWS = 1_000_000  # ids and keys of documents, 16 bytes each; beyond it the join is left to Spark


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text, as a signed integer; zero without words.

    A-Z is lowered and words part at ASCII white space. A text of fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):  # in blocks, so that a long text needs little memory
        part = hashes[at : at + (1 << 14), None].view(np.uint8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, key, fingerprint) of every row; `key` tells texts that share an id apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [fingerprint(t.as_py()) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("key"), pa.array(prints, pa.int64())], ["doc_id", "key", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("key"), "text").mapInArrow(run, "doc_id long, key long, fingerprint long")


def segment_counts(fp: Column) -> Column:
    """The two halves of a fingerprint, each with the bit counts of its 16 segments, two bits a count."""
    halves = F.array(F.shiftrightunsigned(fp, 32), fp.bitwiseAND(F.lit(0xFFFFFFFF)))
    # Two bits x become their count by x - (x >> 1), for all 16 segments at once.
    counts = F.transform(halves, lambda h: h - F.shiftright(h, 1).bitwiseAND(F.lit(0x55555555)))
    return F.transform(counts, lambda c, half: F.struct(half.alias("half"), c.alias("cell")))


def differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def pairs_with_representatives(prints: DataFrame) -> DataFrame:
    """(src, dst): links between the fingerprints of a cell and a few of its members that stand for it.

    A dense cloud of near fingerprints mostly hangs together by these, which are as many as its members.
    """
    cells = prints.select(F.col("fingerprint").alias("src"), F.inline(segment_counts(F.col("fingerprint"))))
    mixed = F.xxhash64("src")
    some = F.array_distinct(F.array(F.min("src"), F.max("src"), F.min_by("src", mixed), F.max_by("src", mixed)))
    chosen = cells.groupBy("half", "cell").agg(some.alias("some"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    pairs = cells.join(chosen, ["half", "cell"]).select("src", F.explode("some").alias("dst"))
    return pairs.where((F.col("src") != F.col("dst")) & (differing_bits("src", "dst") <= MAX_BITS))


def with_roots(prints: DataFrame, stars: DataFrame) -> DataFrame:
    """(fingerprint, root): the component of each fingerprint; one without links is its own."""
    return prints.select("fingerprint").join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def pairs_between(rooted: DataFrame) -> DataFrame:
    """(src, dst) for the roots of all fingerprints that differ in at most three bits and have different roots.

    Cells within one component need no comparison. In the others, members of the
    component with the smallest root are compared with those of other
    components only, so a large component costs no more than its size for each outsider.
    """
    fp = F.col("fingerprint")
    # One count lower in one segment; the neighbour above finds this cell from its own side.
    one_less = lambda c, j: F.when(F.shiftright(c, 2 * j).bitwiseAND(F.lit(3)) > 0, c - (1 << 2 * j))
    around = F.flatten(
        F.transform(
            segment_counts(fp),
            lambda s: F.transform(
                F.array_compact(F.array(s["cell"], *[one_less(s["cell"], j) for j in range(16)])),
                lambda c: F.struct(s["half"].alias("half"), c.alias("cell"), (c == s["cell"]).alias("own")),
            ),
        )
    )
    in_cell = Window.partitionBy("half", "cell")
    seen = rooted.select("fingerprint", "root", F.inline(around)).withColumns(
        {"_low": F.min("root").over(in_cell), "_high": F.max("root").over(in_cell), "_lived_in": F.max("own").over(in_cell)}
    )
    open_cells = seen.where((F.col("_low") != F.col("_high")) & F.col("_lived_in"))
    rows = saved(open_cells.select("half", "cell", "fingerprint", "root", "own", (F.col("root") == F.col("_low")).alias("low")), "open-cells")
    wanted = F.when(F.col("low"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    a = rows.where("own").select("half", "cell", F.col("fingerprint").alias("a"), F.col("root").alias("src"), F.explode(wanted).alias("low"))
    b = rows.select("half", "cell", F.col("fingerprint").alias("b"), F.col("root").alias("dst"), "low")
    near = (F.col("src") != F.col("dst")) & (differing_bits("a", "b") <= MAX_BITS)
    return a.join(b, ["half", "cell", "low"]).where(near).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """(fingerprint, root) of all distinct fingerprints; those that links of at most three bits join share a root."""
    first = saved(with_roots(prints, star_edges(pairs_with_representatives(prints))), "first-components")
    between = star_edges(pairs_between(first)).select(F.col("node").alias("root"), F.col("root").alias("_root"))
    return first.join(between, "root", "left").select("fingerprint", F.coalesce("_root", "root").alias("root"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, key, fingerprint, component, component_id) for every row of `docs`.

    component_id is the smallest doc_id that can be reached over links of at
    most three bits. Texts without words share fingerprint zero. Rows with a
    null id take part, but lend no id; a component of such rows alone has none.
    `component` tells components apart even so: it is one of their fingerprints.
    """
    rows = saved(with_fingerprints(docs), "fingerprints")
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    member = saved(distinct.join(linked_fingerprints(distinct), "fingerprint"), "linked-fingerprints")
    first = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = saved(member.join(first, "root").select("fingerprint", F.col("root").alias("component"), "component_id"), "fingerprint-components")
    return rows.join(components, "fingerprint").select("doc_id", "key", "fingerprint", "component", "component_id")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint as 16 hex digits and its component."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest id, with all its columns.

    Texts that share an id are documents of their own. Of rows equal in id and
    text one stays. A row without an id stays only if no document with an id is in its component.
    """
    document = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    found = near_duplicates(docs).groupBy("component", document.alias("document")).agg(F.count(F.lit(1)).alias("rows"))
    first = found.groupBy("component").agg(F.min("document").alias("first"))
    judged = saved(found.join(first, "component").select("document.*", "rows", (F.col("document") == F.col("first")).alias("stays")), "judged-documents")
    # Most documents stay as they are, so only the others are looked up.
    others = judged.where(~F.col("stays") | (F.col("rows") > 1)).select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "stays")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key(F.col("text")) == F.col("_key"))
    looked_up = lambda stays: broadcast_upto(others.where(F.col("stays") == stays).drop("stays"), BROADCAST_ROWS)
    kept = docs.join(looked_up(False), same, "left_anti")
    if others.where("stays").isEmpty():
        return kept
    once = kept.join(looked_up(True), same, "left_semi").withColumn("_key", text_key(F.col("text"))).dropDuplicates(["doc_id", "_key"]).drop("_key")
    return kept.join(looked_up(True), same, "left_anti").unionByName(once)
