"""Secret scans: known credential shapes and a battery of randomness tests.

Credentials with a known shape (a value assigned to a password-like name, an
access key id, a long hex string) are matched by pattern. Other secrets look
like random strings. For every long unbroken token the scan infers the
encoding (hex, letters, base32, alphanumeric or base64) and tests its characters
against random ones of that alphabet: chi-squared for uniform use of the
alphabet, Wald-Wolfowitz runs about the alphabet's middle, and lag-one serial
correlation. A token is reported if no test rejects randomness and if ordinary
text is unlikely to give such a token. The second question is a likelihood
ratio: random characters of the encoding against ordinary text, by the letter
pairs of the corpus itself and by switches between digits, capitals and small letters. Text reaches
a ratio of x with a chance of 1/x at most, which is a p-value;
Benjamini-Hochberg control over the whole corpus, apart for each class of
length, bounds the share of false reports. Long tokens carry more evidence, and
no class pays for the chance hits of another.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import LOWER, UPPER, let, table

# Known shapes: name, pattern, group whose length counts, least length.
SHAPES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)

# Tokens that the randomness tests look at, and the alphabets they may be written in.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
ALPHABETS = (
    (r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    (r"^([a-z]+|[A-Z]+)$", LOWER),
    (r"^([a-z2-7]+|[A-Z2-7]+)$", LOWER + "234567"),
    (r"^([a-z0-9]+|[A-Z0-9]+)$", "0123456789" + LOWER),
    (r"^[A-Za-z]+$", UPPER + LOWER),
    (r"^[A-Za-z0-9]+$", "0123456789" + UPPER + LOWER),
    (r"^[A-Za-z0-9+/]+$", UPPER + LOWER + "0123456789+/"),
    (r"^[A-Za-z0-9_-]+$", UPPER + LOWER + "0123456789-_"),
    (r"", UPPER + LOWER + "0123456789+/-_"),
)

# Normal deviates beyond which a test rejects randomness, at a p-value of 0.001.
ONE_SIDED, TWO_SIDED = 3.0902, 3.2905
TEXT_SWITCHES = 0.15  # character-class switches per place in ordinary identifiers and paths
EVEN_SHARE = 0.1  # part of each letter's followers that is spread evenly, for pairs the corpus lacks
FALSE_REPORTS = 0.01  # share of false reports to allow
LENGTH_CLASSES = (32, 64)  # bounds of the three classes of length
STEPS = 20  # histogram steps per power of ten of a p-value
LOWEST = 300  # p-values end at 1e-300


def spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """(start, end, match) of every leftmost, non-overlapping match, in characters.

    Matches whose `group` is shorter than `least` are dropped after matching.
    Only texts with a match pay for more than one search.
    """
    found = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    between = F.split(text, pattern, -1)

    # Starts are gathered as text: a list would be copied span by span for each one added.
    add = lambda a, x: let(
        a["at"] + F.length(x["before"]),
        lambda start: F.struct((start + F.length(x["match"])).alias("at"), F.concat(a["starts"], F.lit(","), start.cast("string")).alias("starts")),
    )
    starts = lambda z: F.split(F.substring(F.aggregate(z, F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")), add)["starts"], 2, 1 << 30), ",")
    span = lambda start, match: F.struct(start.alias("start"), (start + F.length(match)).alias("end"), match.alias("match"))
    located = let(
        F.filter(F.arrays_zip(found(0).alias("match"), found(group).alias("value"), between.alias("before")), lambda x: x["match"].isNotNull()),
        lambda z: F.array_compact(F.zip_with(z, starts(z), lambda x, start: F.when(F.length(x["value"]) >= least, span(start.cast("int"), x["match"])))),
    )
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast("array<struct<start:int,end:int,match:string>>"))


def inferred_alphabet(token: Column) -> Column:
    return F.coalesce(*[F.when(token.rlike(pattern), F.lit(alphabet)) for pattern, alphabet in ALPHABETS])


def looks_random(token: Column) -> Column:
    """True if no test of the battery tells the token from random characters of its encoding."""
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, v: a + v)
    as_one = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))  # null past the last place

    def tests(x: Column, m: Column) -> Column:
        n, k, mean, high = (m[name] for name in ("n", "k", "mean", "high"))
        above = lambda v: v > k / 2
        # Equal characters stand together once sorted; the n-th of a run adds 2n - 1, and so a run of n adds n squared.
        squares = F.aggregate(
            F.array_sort(x),
            F.struct(F.lit(-1.0).alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum")),
            lambda a, v: F.struct(
                v.alias("last"),
                F.when(v == a["last"], a["run"] + 1).otherwise(1.0).alias("run"),
                (a["sum"] + F.when(v == a["last"], 2 * a["run"] + 1).otherwise(1.0)).alias("sum"),
            ),
        )["sum"]
        uniform = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        runs = 1 + total(F.transform(x, lambda v, i: as_one(above(v) != above(F.get(x, i + 1)))))
        ordered = let(2 * high * (n - high), lambda p: F.abs(runs - p / n - 1) <= TWO_SIDED * F.sqrt(p * (p - n) / (n * n * (n - 1))))
        variance = total(F.transform(x, lambda v: (v - mean) * (v - mean)))
        lag = total(F.transform(x, lambda v, i: F.coalesce((v - mean) * (F.get(x, i + 1) - mean), F.lit(0.0))))
        serial = F.abs(lag) * F.sqrt(n) <= TWO_SIDED * variance
        return F.coalesce((high > 1) & (high < n - 1) & (uniform <= ONE_SIDED) & ordered & serial, F.lit(False))

    def battery(alphabet: Column) -> Column:
        written = F.when(F.length(alphabet) <= 36, F.lower(token)).otherwise(token)
        moments = lambda x: F.struct(
            F.size(x).cast("double").alias("n"),
            F.length(alphabet).cast("double").alias("k"),
            (total(x) / F.size(x)).alias("mean"),
            total(F.transform(x, lambda v: (v > F.length(alphabet) / 2).cast("double"))).alias("high"),
        )
        places = F.transform(F.split(written, ""), lambda c: F.instr(alphabet, c).cast("double"))
        return let(places, lambda x: let(moments(x), lambda m: tests(x, m)))

    return let(inferred_alphabet(token), battery)


def letter_pairs(docs: DataFrame) -> list[float]:
    """How rarely each letter follows another in all texts: -log10 of its share, at 26 * letter before + letter.

    Equal runs of letters are counted first, so that few rows are taken apart;
    676 counts reach the driver. Upper and lower case count alike.
    """
    runs = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("run")).where(F.length("run") > 1).groupBy("run").count()
    pairs = let(F.split("run", ""), lambda x: F.transform(x, lambda c, i: F.concat(c, F.get(x, i + 1))))
    seen = dict(runs.select("count", F.explode(pairs).alias("pair")).where("pair IS NOT NULL").groupBy("pair").agg(F.sum("count")).collect())
    followers = {a: sum(seen.get(a + b, 0) for b in LOWER) for a in LOWER}
    share = lambda a, b: seen.get(a + b, 0) / followers[a] if followers[a] else 1 / 26
    return [-math.log10((1 - EVEN_SHARE) * share(a, b) + EVEN_SHARE / 26) for a in LOWER for b in LOWER]


def text_evidence(token: Column, pairs: list[float]) -> Column:
    """log10 of how much likelier the token is as random characters of its encoding than as ordinary text; 0 if it is not.

    `pairs` comes from `letter_pairs`. All alphabets count as equally likely beforehand.
    """
    kinds = F.split(F.translate(token, f"0123456789{UPPER}{LOWER}+/-_", "0" * 10 + "A" * 26 + "a" * 26 + "____"), "")
    letters = F.transform(F.split(F.lower(token), ""), lambda c: F.instr(F.lit(LOWER), c))

    def rarity(kind: Column, before: Column, letter: Column, letter_before: Column) -> Column:
        switch = F.when(before.isNull(), math.log10(4)).when(kind == before, -math.log10(1 - TEXT_SWITCHES)).otherwise(-math.log10(TEXT_SWITCHES / 3))
        char = (
            F.when((letter > 0) & (letter_before > 0), F.get(F.lit(pairs), (letter_before - 1) * 26 + letter - 1))
            .when(letter > 0, math.log10(26))
            .otherwise(F.when(kind == "0", 1.0).otherwise(math.log10(4)))
        )
        return switch + char

    as_text = let(
        F.arrays_zip(kinds.alias("kind"), letters.alias("letter")),
        lambda x: F.aggregate(
            F.transform(x, lambda c, i: rarity(c["kind"], F.get(x, i - 1)["kind"], c["letter"], F.get(x, i - 1)["letter"])), F.lit(0.0), lambda a, v: a + v
        ),
    )
    as_random = F.length(token) * F.log10(F.length(inferred_alphabet(token))) + math.log10(len(ALPHABETS))
    return F.greatest(F.least(as_text - as_random, F.lit(float(LOWEST))), F.lit(0.0))


def length_class(token: Column) -> Column:
    return F.when(F.length(token) < LENGTH_CLASSES[0], 0).when(F.length(token) < LENGTH_CLASSES[1], 1).otherwise(2)


def evidence_thresholds(docs: DataFrame, pairs: list[float]) -> list[float]:
    """The least evidence to report, for each class of length, from all tokens of the corpus.

    Benjamini-Hochberg on a histogram of p-values; at most 3 x 6,000 counts reach the driver.
    """
    tokens = docs.select(F.explode(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).alias("token"))
    histogram = (
        tokens.groupBy(length_class(F.col("token")).alias("length"), F.floor(text_evidence(F.col("token"), pairs) * STEPS).alias("step")).count().collect()
    )
    out = []
    for c in range(len(LENGTH_CLASSES) + 1):
        steps = sorted(((r["step"], r["count"]) for r in histogram if r["length"] == c), reverse=True)
        total, seen, least = sum(n for _, n in steps), 0, math.inf
        for step, n in steps:
            seen += n
            if 10 ** (-step / STEPS) <= FALSE_REPORTS * seen / total:
                least = step / STEPS
        out.append(least)
    return out


def touches_known(spans: Column) -> Column:
    """For each of the sorted spans (start, rank, end, match): is it a token that shares a character with a span of known shape?

    One sweep looks for known spans that begin before a token, another for later ones.
    """
    token = lambda s: s["match"].isNotNull()

    def sweep(ordered: Column, first: int, hit, edge) -> Column:
        step = lambda a, s: F.struct(F.when(token(s), a["edge"]).otherwise(edge(a["edge"], s)).alias("edge"), F.concat(a["out"], F.when(token(s) & hit(a["edge"], s), "1").otherwise("0")).alias("out"))
        return F.aggregate(ordered, F.struct(F.lit(first).alias("edge"), F.lit("").alias("out")), step)["out"]

    before = sweep(spans, 0, lambda edge, s: edge > s["start"], lambda edge, s: F.greatest(edge, s["end"]))
    after = sweep(F.reverse(spans), (1 << 31) - 1, lambda edge, s: edge < s["end"], lambda edge, s: F.least(edge, s["start"]))
    return F.zip_with(F.split(before, ""), F.split(F.reverse(after), ""), lambda x, y: (x == "1") | (y == "1"))


def secret_spans(text: Column, pairs: list[float], thresholds: list[float]) -> Column:
    """(start, end, kind) of every secret in a text, by start and then by kind as listed in SHAPES; `random` comes last.

    A random token that touches a span of known shape is left to that span.
    """
    whole = F.coalesce(text, F.lit(""))
    ranked = lambda found, rank, match: F.transform(
        found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), match(s).cast("string").alias("match"))
    )
    known = [ranked(spans(whole, pattern, group, least), i, lambda s: F.lit(None)) for i, (_, pattern, group, least) in enumerate(SHAPES)]
    tokens = ranked(spans(whole, TOKEN), len(SHAPES), lambda s: s["match"])
    enough = lambda t: text_evidence(t, pairs) >= F.element_at(F.array(*[F.lit(x) for x in thresholds]), length_class(t) + 1)
    names = F.array(*[F.lit(n) for n, *_ in SHAPES], F.lit("random"))
    secret = lambda s, touches: s["match"].isNull() | (~touches & enough(s["match"]) & looks_random(s["match"]))
    named = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.element_at(names, s["rank"] + 1).alias("kind"))
    return let(
        F.array_sort(F.concat(*known, tokens)),
        lambda found: F.array_compact(F.zip_with(found, touches_known(found), lambda s, touches: F.when(s.isNotNull() & secret(s, touches), named(s)))),
    )


def find_secrets(docs: DataFrame, column: str = "secrets") -> DataFrame:
    """`docs` with the spans of all secrets of each whole text in `column`; a null text has none."""
    pairs = letter_pairs(docs)
    return docs.withColumn(column, secret_spans(F.col("text"), pairs, evidence_thresholds(docs, pairs)))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of the known shapes, a digest of their spans, and all spans as kind:start:end."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    listed = lambda xs: F.array_join(F.transform(xs, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return find_secrets(docs).select(
        "doc_id",
        *[count(name) for name, *_ in SHAPES],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by `mark`; n_chars follows, other columns stay.

    Spans that overlap are replaced by one mark. Documents without secrets come out unchanged.
    """
    found = find_secrets(docs, "_secrets")
    text = F.col("text")
    cut = F.aggregate(
        "_secrets",
        F.struct(F.lit(0).alias("upto"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["upto"], s["end"]).alias("upto"),
            F.when(s["start"] >= a["upto"], F.concat(a["out"], F.substring(text, a["upto"] + 1, s["start"] - a["upto"]), F.lit(mark)))
            .otherwise(a["out"])
            .alias("out"),
        ),
    )
    clean = let(cut, lambda c: F.concat(c["out"], F.substring(text, c["upto"] + 1, F.length(text))))
    out = found.withColumn("_text", F.when(F.size("_secrets") > 0, clean).otherwise(text))
    count = {"n_chars": F.when(F.size("_secrets") > 0, F.length("_text").cast("long")).otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {}
    return out.withColumns({**count}).withColumn("text", F.col("_text")).select(*docs.columns)
