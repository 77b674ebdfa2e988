"""Mixing sources to target weights by iterative proportional fitting (raking).

Documents fall into cells of equal source, language and topic. The cells'
token weights are scaled to the target total of each source, then of each
language, then of each topic, and again, until they settle (Deming and
Stephan, 1940). No cell can weigh more than the tokens it has: full cells stay
at their tokens, and the other cells of the group make up for them. Likewise a
group that has fewer tokens than its target is kept whole, and the other groups
share what it lacks. A document is then kept with its cell's calibrated
probability: weight over tokens.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import broadcast_upto, saved, table

# Targets: each group's share is its share of tokens to this power, rescaled
# to sum to one. 1 keeps the natural mix, 0 makes all groups equal.
EXPONENTS = {"source": 0.7, "lang": 0.7, "topic": 0.9}
KEEP = 0.75  # expected share of all tokens to keep
SETTLED = 0.005  # stop when the totals miss their targets by less than this share of the tokens
ROUNDS = 100  # rounds to spend on targets that no sample of the corpus can meet together
STEPS = 32  # histogram steps per doubling of a source's size or factor
LARGEST = 1e60  # bound of the factors, which grow without end if targets exclude each other
BROADCAST_CELLS = 200_000

# A document's topic is the first whose pattern occurs in it; else "general".
TOPICS = {
    "legal": r"(?i)licen[sc]e|copyright|warrant(y|ies)",
    "software": r"(?i)password|passwd|api_?key|secret|token",
    "contact": r"[A-Za-z0-9]@[A-Za-z0-9]",
    "tables": r" \| ",
}


def topic_of(text: Column) -> Column:
    out = None
    for name, pattern in TOPICS.items():
        out = F.when(text.rlike(pattern), name) if out is None else out.when(text.rlike(pattern), name)
    return out.otherwise("general")


def shares(groups: dict[str, float], power: float) -> dict[str, float]:
    """Target shares of groups with these token totals; they sum to one."""
    raised = {g: n**power for g, n in groups.items()}
    total = sum(raised.values()) or 1.0
    return {g: n / total for g, n in raised.items()}


def level(parts: Iterable[tuple[float, float]], goal: float) -> float:
    """The least factor f for which the sum of min(have, f * ask) over (have, ask) reaches `goal`.

    The sum is the least, over all counts of parts that are used up, of a line in f.
    """
    by_ask = sorted((p for p in parts if p[0] > 0), key=lambda p: p[1] / p[0])
    used_up, asked, factor = sum(have for have, _ in by_ask), 0.0, 0.0
    for have, ask in by_ask:
        used_up -= have
        asked += ask
        if asked > 0:
            factor = max(factor, (goal - used_up) / asked)
    return factor


def rake(cells: DataFrame, exponents: dict[str, float], keep: float, weights: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """`cells` (source, lang, topic, tokens) with each cell's calibrated `probability`.

    `weights` gives all groups of a dimension their target weights. Other
    dimensions follow their exponents.
    There may be very many sources, so their factors are found in Spark: each
    round is one aggregate over the cells. Languages and topics are few; their
    factors, and histograms of the sources' factors by both, are all that the
    driver holds.
    """
    by_pair = {(r["lang"], r["topic"]): r["n"] for r in cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("n")).collect()}
    total = sum(by_pair.values())
    if not total:
        return cells.withColumn("probability", F.lit(0.0))
    dims, weights = ("lang", "topic"), weights or {}
    targets = []
    for i, dim in enumerate(dims):
        groups: dict[str, float] = {}
        for pair, n in by_pair.items():
            groups[pair[i]] = groups.get(pair[i], 0) + n
        wanted = shares({g: weights[dim][g] for g in groups}, 1) if dim in weights else shares(groups, exponents[dim])
        more = level([(n, wanted[g]) for g, n in groups.items()], total * keep)
        targets.append({g: min(n, more * wanted[g]) for g, n in groups.items()})

    step = lambda c: F.floor(F.log2(c) * STEPS).alias("step")
    given = weights.get("source")
    named = F.create_map(*[F.lit(x) for g, w in given.items() for x in (g, float(w))]) if given else None
    raised = lambda n: F.pow(n, F.lit(exponents["source"])) if named is None else named[F.col("source")]
    sources = cells.groupBy("source").agg(F.sum("tokens").alias("n"))
    sizes = sources.withColumn("raised", raised(F.col("n"))).groupBy(step(F.col("n")), F.floor(F.log2("raised") * STEPS)).agg(F.sum("n").alias("n"), F.sum("raised").alias("raised")).collect()
    more = level([(r["n"], r["raised"]) for r in sizes], total * keep)
    per_source = Window.partitionBy("source")
    in_source = F.sum("tokens").over(per_source)
    source_target = F.least(in_source, raised(in_source) * more)

    # The same as `level`, for all sources at once.
    upto = per_source.orderBy("factor", "lang", "topic").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    used_up = in_source - F.sum("tokens").over(upto)
    source_factor = (source_target - used_up) / F.sum(F.col("tokens") * F.col("factor")).over(upto)

    factors: list[dict[str, float]] = [dict.fromkeys(t, 1.0) for t in targets]
    for _ in range(ROUNDS):
        looked_up = [F.create_map(*[F.lit(x) for kv in f.items() for x in kv])[F.col(dim)] for dim, f in zip(dims, factors, strict=True)]
        scaled = (
            cells.withColumn("factor", looked_up[0] * looked_up[1])
            .withColumn("reached", source_factor)
            .withColumn("by_source", F.greatest(F.max("reached").over(per_source), F.lit(0.0)))
            .withColumn("probability", F.least(F.col("by_source") * F.col("factor"), F.lit(1.0)))
        )
        now = scaled.groupBy("lang", "topic", step(F.col("by_source"))).agg(
            F.sum("tokens").alias("n"), F.sum(F.col("tokens") * F.col("by_source")).alias("asked"), F.sum(F.col("tokens") * F.col("probability")).alias("kept")
        )
        now = now.collect()
        # The sources have just been brought to their targets; the others must fit as well.
        gap = 0.0
        for dim, target in zip(dims, targets, strict=True):
            kept = dict.fromkeys(target, 0.0)
            for r in now:
                kept[r[dim]] += r["kept"]
            gap += sum(abs(target[g] - kept[g]) for g in target)
        if gap <= SETTLED * total:
            break
        for i, dim in enumerate(dims):
            parts: dict[str, list[tuple[float, float]]] = {g: [] for g in targets[i]}
            for r in now:
                parts[r[dim]].append((r["n"], r["asked"] * factors[1 - i][r[dims[1 - i]]]))
            factors[i] = {g: min(max(level(p, targets[i][g]), 1 / LARGEST), LARGEST) for g, p in parts.items()}
    else:
        warnings.warn(f"no sample meets all targets; languages and topics miss theirs by {gap / total:.1%} of all tokens", stacklevel=2)
    return scaled.select(*cells.columns, "probability")


def mixed(
    docs: DataFrame, exponents: dict[str, float] = EXPONENTS, keep: float = KEEP, seed: int = 0, weights: dict[str, dict[str | None, float]] | None = None
) -> DataFrame:
    """A sample of `docs` whose expected tokens by source, language and topic meet the targets.

    `weights` sets target weights by name, for example {"lang": {"en": 3, "de": 1}};
    groups that it leaves out fall out, and `keep` is a share of the rest. Dimensions without weights keep their
    natural shares, evened out by their exponents. Targets that no sample can meet together are
    missed with a warning.

    Adds mix_topic, mix_tokens and mix_probability, instead of columns of these
    names. Null sources and languages form groups of their own. Documents
    without tokens fall out. The draw depends on the document and the seed
    alone, so a rerun gives the same sample and equal rows share their fate.
    """
    added = ("mix_topic", "mix_tokens", "mix_probability")
    kept = [c for c in docs.columns if c not in added]
    name = lambda g: "" if g is None else f"={g}"
    group = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    text = F.coalesce("text", F.lit(""))
    described = docs.select(
        F.struct(*kept).alias("doc"),
        group(F.col("source")).alias("source"),
        group(F.col("lang")).alias("lang"),
        topic_of(text).alias("topic"),
        F.size(F.array_remove(F.split(text, r"\s"), "")).cast("long").alias("tokens"),
    )
    by_group = {dim: {g if dim == "topic" else name(g): w for g, w in given.items() if w > 0} for dim, given in (weights or {}).items()}
    for dim, given in by_group.items():
        described = described.where(F.col(dim).isin(*given))
    cells = saved(described.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "mix-cells")
    chance = broadcast_upto(saved(rake(cells, exponents, keep, by_group).drop("tokens"), "mix-probabilities"), BROADCAST_CELLS)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc.doc_id", F.coalesce("doc.text", F.lit(""))), F.lit(1 << 52)) / float(1 << 52)
    return (
        described.join(chance, ["source", "lang", "topic"])
        .where((F.col("tokens") > 0) & (draw < F.col("probability")))
        .select("doc.*", F.col("topic").alias("mix_topic"), F.col("tokens").alias("mix_tokens"), F.col("probability").alias("mix_probability"))
    )


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The sampled documents with their group, tokens and calibrated probability."""
    return mixed(table(spark, root, "documents").select("doc_id", "source", "lang", "text")).drop("text")
