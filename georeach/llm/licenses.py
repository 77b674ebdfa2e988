"""License scans as an exact set-similarity join.

Text blocks are joined with license templates: a block matches a template if
it holds at least a given share of the template's distinct words. Words are
ordered by their frequency in the whole corpus, rarest first, and three
filters cut the join down without losing a match (Chaudhuri et al., ICDE 2006;
Xiao et al., "PPJoin", WWW 2008):

* prefix: if `need` of a template's words must occur, one of its first
  `size - need + 1` must, so only those are joined;
* length: the block must have `need` template words at all;
* position: the words left from the first common one on must suffice.

Blocks are overlapping word windows at least twice as long as any template, so
every place that a template can stand in lies whole inside one of them.
Templates marked exact must also stand there word for word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import let, saved, table, text_key, words


@dataclass(frozen=True)
class Template:
    """A license text. Exact ones match only where all their words stand in order."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
)

# Opening or grant sentences of common licenses, lower-cased.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa"),
)

# Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9


def _strings(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def rarest_first(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """The vocabulary by the number of documents that hold each word, rarest first.

    The counts cover the whole corpus; only the templates' own words reach the driver.
    """
    found = docs.select(F.explode(F.array_intersect(_strings(sorted(vocabulary)), words(F.col("text")))).alias("word"))
    count = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (count.get(w, 0), w))


def license_matches(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, key, n_words, copies, matches) for every distinct (id, text) of `docs`.

    `copies` counts the equal rows. `matches` lists (label, exact, at, score)
    for each template found; `at` is the first word of an exact match, else null.
    """
    spark = docs.sparkSession
    texts = [t.text.split() for t in templates]
    order = rarest_first(docs, {w for t in texts for w in t})
    rank = {w: i for i, w in enumerate(order)}
    stride = max(map(len, texts))

    # The inverted index: one row for each word in a template's prefix, so that the join repeats no row.
    index: dict[str, list[tuple]] = {}
    for t, w in zip(templates, texts, strict=True):
        tokens = sorted(set(w), key=rank.get)
        need = len(tokens) if t.exact else math.ceil(containment * len(tokens) - 1e-9)
        for i, token in enumerate(tokens[: len(tokens) - need + 1]):
            index.setdefault(token, []).append((i, t.label, t.exact, w, tokens, need))
    prefixes = sorted(index)
    template = "struct<at:int,label:string,exact:boolean,phrase:array<string>,tokens:array<string>,need:int>"
    index = spark.createDataFrame(list(index.items()), f"token string, templates array<{template}>")
    w = F.col("w")
    hits = F.filter(F.transform(w, lambda x, i: F.when(x.isin(prefixes), i)), lambda i: i.isNotNull())
    # A hit lies in the block that starts at its stride and in the one before.
    numbers = F.array_distinct(
        F.flatten(F.transform(hits, lambda i: let(F.floor(i / stride).cast("int"), lambda b: F.array(b, F.greatest(b - 1, F.lit(0))))))
    )
    blocks = (
        docs.select("doc_id", text_key(F.col("text")).alias("key"), words(F.col("text")).alias("w"))
        .select("doc_id", "key", "w", F.size("w").alias("n_words"), F.posexplode_outer(numbers).alias("nth", "number"))
        .select(
            "doc_id",
            "key",
            "n_words",
            F.coalesce("nth", F.lit(0)).alias("nth"),
            (F.col("number") * stride).alias("start"),
            F.slice("w", F.col("number") * stride + 1, 2 * stride).alias("block"),
        )
        .withColumn("common", F.array_intersect(_strings(order), "block"))  # in global order
    )
    candidates = blocks.select("*", F.posexplode_outer("common").alias("block_at", "token")).join(F.broadcast(index), "token", "left")
    overlap = lambda t: F.size(F.array_intersect("common", t["tokens"]))
    enough = lambda t: (
        (F.size("common") >= t["need"])
        & (F.least(F.size(t["tokens"]) - t["at"], F.size("common") - F.col("block_at")) >= t["need"])
        & (overlap(t) >= t["need"])
    )

    def places(phrase: Column) -> Column:
        stands = lambda x, i: (x == phrase[0]) & (F.slice("block", i + 1, F.size(phrase)) == phrase)
        return F.filter(F.transform("block", lambda x, i: F.when(stands(x, i), F.col("start") + i)), lambda i: i.isNotNull())

    def matches(t: Column) -> Column:
        at = F.when(t["exact"], places(t["phrase"])).otherwise(F.array(F.lit(None).cast("int")))
        return F.transform(at, lambda i: F.struct(t["label"].alias("label"), t["exact"].alias("exact"), i.alias("at"), (overlap(t) / F.size(t["tokens"])).alias("score")))

    found = candidates.select(
        "doc_id",
        "key",
        "n_words",
        ((F.col("nth") == 0) & (F.coalesce("block_at", F.lit(0)) == 0)).cast("int").alias("first"),
        F.flatten(F.transform(F.filter("templates", enough), matches)).alias("found"),
    )
    return found.groupBy("doc_id", "key", "n_words").agg(
        F.sum("first").alias("copies"), F.array_distinct(F.flatten(F.collect_set("found"))).alias("matches")
    )


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: license phrases and where they stand, all labels found, and the best containment.

    A null or wordless text has no words and no labels. Repeated rows each get
    their own, equal, result.
    """
    found = saved(license_matches(table(spark, root, "documents")), "license-matches")
    places = F.array_sort(F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: m["at"]))
    label = lambda ms: F.array_join(F.array_sort(F.array_distinct(F.transform(ms, lambda m: m["label"]))), ",")
    one = found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        label(F.filter("matches", lambda m: m["exact"])).alias("base_labels"),
        label(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    )
    return one.drop("copy")
