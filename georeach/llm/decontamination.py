"""Benchmark decontamination by winnowing.

Every text is reduced to the minimum k-gram hash of each sliding window
(Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). With k = 4 and
seven k-grams to a window, a window spans exactly ten words, so any shared span
of ten words leaves the same fingerprint, at the same offset, on both sides.
Training and benchmark fingerprints are joined; each hit is then extended to
the ten-word windows that can have left it, and those are joined by their
words, so that no hash collision survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import BETWEEN_WORDS, broadcast_upto, let, saved, table, text_key, words

K = 4  # words of a k-gram
WINDOW = 10  # words of a shared span that must be found
POSITION_BITS = 28  # a packed fingerprint: the high bits of the hash, then the k-gram's position

# Benchmark fingerprints and the ids and keys of documents with hits, some 16 bytes each, are
# broadcast up to this many (about 100 MB); beyond it the join is left to Spark. The result is the same.
BROADCAST_ROWS = 2_000_000


def folded_words(text: Column) -> Column:
    """Words for hashing, in the case of the fast built-in `lower`.

    Windows that are equal with only A-Z lowered are equal here too, so no
    shared window is lost; the exact comparison comes after the join. Capital
    sigma is lowered first, as its lower case would depend on what follows.
    """
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u03a3"), F.lit("\u03c3")))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _pairs(values: Column, step: int, combine) -> Column:
    """Each value combined with the one `step` places on."""
    return F.transform(values, lambda v, i: combine(v, F.get(values, i + step)))


def packed_grams(w: Column, k: int) -> Column:
    """Hash and position of the k-gram that starts at each word, packed into longs.

    The last k - 1 entries run over the end and must be cut off. Four-grams are
    hashed as pairs of hashed pairs, which takes half the steps.
    """

    def pack(h: Column, i: Column) -> Column:
        return h.bitwiseAND(F.lit(-(1 << POSITION_BITS))).bitwiseOR(i.cast("long"))

    if k != 4:
        return F.transform(w, lambda x, i: pack(F.xxhash64(x, *[F.get(w, i + j) for j in range(1, k)]), i))
    return let(
        _pairs(w, 1, F.xxhash64),
        lambda h: F.transform(h, lambda x, i: pack(F.xxhash64(x, F.get(h, i + 2)), i)),
    )


def window_minima(w: Column) -> Column:
    """The smallest packed k-gram of each ten-word window, in window order; empty for fewer than ten words."""
    least = lambda a, b: F.least(a, b)
    # Minima over 2, 4 and then 7 k-grams.
    minima = let(
        packed_grams(w, K),
        lambda g: let(_pairs(g, 1, least), lambda two: let(_pairs(two, 2, least), lambda four: _pairs(four, 3, least))),
    )
    return F.when(F.size(w) >= WINDOW, F.slice(minima, 1, F.size(w) - WINDOW + 1)).otherwise(F.array().cast("array<bigint>"))


def gram_hash(packed: Column) -> Column:
    return F.shiftright(packed, POSITION_BITS)


def gram_position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window, length, gram, offset) for every window of every item.

    An item of fewer than ten words is one window; its fingerprint is its
    first k-gram (all its words, if fewer).
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("w"), folded_words(F.col("text")).alias("f")).where(F.size("w") > 0)
    full = (
        items.where(F.size("w") >= WINDOW)
        .select("item_id", "w", F.posexplode(window_minima(F.col("f"))).alias("start", "packed"))
        .select(
            "item_id",
            F.array_join(F.slice("w", F.col("start") + 1, WINDOW), " ").alias("window"),
            F.lit(WINDOW).alias("length"),
            gram_hash(F.col("packed")).alias("gram"),
            (gram_position(F.col("packed")) - F.col("start")).alias("offset"),
        )
    )
    size = F.size("w")
    first = F.coalesce(*[F.when(size == k, packed_grams(F.col("f"), k)[0]) for k in range(1, K)], packed_grams(F.col("f"), K)[0])
    short = items.where(size < WINDOW).select(
        "item_id", F.array_join("w", " ").alias("window"), size.alias("length"), gram_hash(first).alias("gram"), F.lit(0).alias("offset")
    )
    return saved(full.unionByName(short).distinct(), "benchmark-windows")


def fingerprints(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, key, n_words, prints) for every document: its winnowed k-grams.

    If the benchmark has items too short for a window to be winnowed, the
    documents give every k-gram of those lengths as well. Save the result before
    exploding it: the optimizer would otherwise filter on the fingerprints
    first, and split the text anew for each of them.
    """
    short = [r[0] for r in windows.where(F.col("length") < WINDOW).select(F.least("length", F.lit(K))).distinct().collect()]
    w = F.col("w")
    # Neighbouring windows mostly share their minimum: keep the last of each run.
    picks = let(window_minima(w), lambda m: F.filter(m, lambda v, i: F.coalesce(v != F.get(m, i + 1), F.lit(True))))
    every = [F.slice(packed_grams(w, k), 1, F.greatest(F.size(w) - k + 1, F.lit(0))) for k in sorted(short)]
    return docs.select("doc_id", text_key(F.col("text")).alias("key"), folded_words(F.col("text")).alias("w")).select(
        "doc_id", "key", F.size("w").cast("long").alias("n_words"), F.array_distinct(F.concat(picks, *every)).alias("prints") if every else picks.alias("prints")
    )


def shared_windows(docs: DataFrame, prints: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, key, start, length, item_id) for every place where a benchmark window occurs in a document."""
    grams = saved(windows.select("gram", "offset", "length").distinct(), "benchmark-grams")
    start = gram_position(F.col("packed")) - F.col("offset")
    hits = (
        prints.select("doc_id", "key", "n_words", F.explode("prints").alias("packed"))
        .withColumn("gram", gram_hash(F.col("packed")))
        .join(broadcast_upto(grams, BROADCAST_ROWS), "gram")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .groupBy("doc_id", "key")
        .agg(F.collect_set(F.struct(start.alias("start"), "length")).alias("spans"))
    )
    hits = saved(hits.withColumnsRenamed({"doc_id": "hit_id", "key": "hit_key"}), "fingerprint-hits")
    same = docs["doc_id"].eqNullSafe(hits["hit_id"]) & (text_key(docs["text"]) == hits["hit_key"])
    # Few documents are hit, so only their texts meet the lists of windows, which may be long.
    texts = docs.select("doc_id", "text").join(broadcast_upto(hits.select("hit_id", "hit_key"), BROADCAST_ROWS), same, "left_semi")
    return (
        texts.join(hits, same)
        .select("doc_id", F.col("hit_key").alias("key"), words(F.col("text")).alias("w"), "spans")
        .select("doc_id", "key", "w", F.explode("spans").alias("s"))
        .select("doc_id", "key", "s.*", F.array_join(F.slice("w", F.col("s.start") + 1, F.col("s.length")), " ").alias("window"))
        .join(windows.select("window", "item_id").distinct(), "window")
        .select("doc_id", "key", "start", "length", "item_id")
    )


def contamination(docs: DataFrame, prints: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, key, n_hit, item_ids) of every document that shares a window with the benchmark.

    n_hit counts the words inside any shared window once. `key` is the text's
    key; rows equal in both id and text make one row here.
    """
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["upto"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], a["upto"]).alias("upto"),
        ),
    )["n"]
    return shared_windows(docs, prints, windows).groupBy("doc_id", "key").agg(
        covered.cast("long").alias("n_hit"), F.collect_set("item_id").alias("item_ids")
    )


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items found.

    A null or wordless text has no words and no hits. Repeated rows each get
    their own, equal, result. An empty benchmark leaves every document clean.
    """
    docs = table(spark, root, "documents")
    windows = benchmark_windows(table(spark, root, "benchmark"))
    prints = saved(fingerprints(docs, windows), "document-fingerprints")
    found = contamination(docs, prints, windows).withColumnRenamed("doc_id", "found_id")
    all_docs = prints.select("doc_id", "key", "n_words")
    ids = F.coalesce(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), F.array().cast("array<string>"))
    return all_docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (all_docs["key"] == found["key"]), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, all columns unchanged."""
    windows = benchmark_windows(benchmark)
    prints = saved(fingerprints(docs, windows), "document-fingerprints")
    found = contamination(docs, prints, windows)
    found = saved(found.select(F.col("doc_id").alias("found_id"), F.col("key").alias("found_key")), "contaminated")
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (text_key(docs["text"]) == found["found_key"])
    return docs.join(broadcast_upto(found, BROADCAST_ROWS), same, "left_anti")
