"""Decontamination, license and secret scans against plain versions over small built texts.

All texts, credentials included, are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from georeach.llm import decontamination, licenses, secrets

from .conftest import DOCUMENTS, in_order, plain_words

ITEMS = "item_id long, text string"


def expected_contamination(docs, items):
    windows = {}
    for item, text in items:
        w = plain_words(text)
        n = min(10, len(w))
        for s in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[s : s + n]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = plain_words(text), set(), set()
        for n in {len(k) for k in windows}:
            for s in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[s : s + n])):
                    found |= items_here
                    hit.update(range(s, s + n))
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), digest, bool(hit)))
    return in_order(out)


def odd_texts():
    rng = random.Random(5)
    vocabulary = ["the", "of", "River", "ÉTÉ", "été", "ΣΟΦΟΣ", "a1", "b", "sea", "x-y", "K"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, some(25)), (2, some(10)), (3, "Only three words"), (4, None), (5, "..."), (6, "same same same same same same"), (7, some(14))]
    docs = [(i, f"{some(20)}, {rng.choice(items)[1]}! {some(15)}") for i in range(40)]
    docs += [(50, None), (51, ""), (52, items[0][1].upper()), (None, items[1][1]), (53, "same " * 5000), (54, some(3000) + items[6][1])]
    docs += [docs[3], docs[3], (3, "another text under a known id, only three words")]
    return docs, items


def test_contamination_equals_a_plain_search(spark, documents):
    docs, items = odd_texts()
    root = documents(docs, benchmark=(items, ITEMS))
    got = decontamination.contamination_report(spark, root)
    assert in_order(got.collect()) == expected_contamination(docs, items)


def test_lists_of_hit_windows_are_never_forced_into_a_broadcast(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, text), (2, "other words")], "doc_id long, text string")
    windows = decontamination.benchmark_windows(spark.createDataFrame([(7, text)], ITEMS))
    prints = decontamination.saved(decontamination.fingerprints(docs, windows), "test-fingerprints")
    marked, mark = [], decontamination.broadcast_upto
    monkeypatch.setattr(decontamination, "broadcast_upto", lambda df, rows: marked.append(df) or mark(df, rows))
    for limit, forced in ((1000, 1), (0, 0)):
        monkeypatch.setattr(decontamination, "BROADCAST_ROWS", limit)
        found = decontamination.shared_windows(docs, prints, windows)
        assert found._jdf.queryExecution().analyzed().toString().count("strategy=broadcast") == forced
        assert found.count() == 191
    assert {t for df in marked for _, t in df.dtypes} <= {"bigint", "int"}


def test_decontamination_keeps_clean_rows_and_extra_columns(spark):
    docs, items = odd_texts()
    frame = spark.createDataFrame([(i, t, "n", n) for n, (i, t) in enumerate(docs)], "doc_id long, text string, key string, w int")
    kept = decontamination.without_benchmark(frame, spark.createDataFrame(items, ITEMS))
    assert kept.columns == frame.columns
    clean = [r[5] is False for r in (expected_contamination([d], items)[0] for d in docs)]
    assert {r.w for r in kept.collect()} == {n for n, ok in enumerate(clean) if ok}


def test_empty_tables(spark, documents):
    root = documents([], benchmark=([], ITEMS))
    assert decontamination.contamination_report(spark, root).count() == 0
    assert licenses.license_report(spark, root).count() == 0
    assert secrets.secret_report(spark, root).count() == 0


def test_license_phrases_equal_a_plain_search(spark, documents):
    phrases = [("mit", ["mit", "license"]), ("apache", ["apache", "license"]), ("gpl", ["general", "public", "license"])]
    docs = [
        (1, "Released under the MIT\nLicense. MIT license, Apache-License!"),
        (2, "license mit public general license"),
        (3, None),
        (4, ""),
        (5, "word " * 4000 + "GNU General Public License " + "tail " * 300 + "general public license"),
        (6, "mit license " * 700),
        (7, "Licensed under CC BY-NC 4.0."),
        (None, "apache license"),
        (1, "Released under the MIT\nLicense. MIT license, Apache-License!"),
    ]
    want = []
    for doc, text in docs:
        w = plain_words(text)
        places = [(i, name) for name, p in phrases for i in range(len(w)) if w[i : i + len(p)] == p]
        starts = [i for i, _ in places]
        want.append((doc, len(w), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in places}))))
    got = licenses.license_report(spark, documents(docs)).collect()
    assert in_order(tuple(r)[:6] for r in got) == in_order(want)
    assert {r.doc_id: r.labels for r in got}[7] == "cc-by-nc"
    assert all(0 <= r.score <= 1 for r in got)


def test_notices_match_at_the_containment_threshold(spark):
    notice = next(t for t in licenses.NOTICES if t.label == "bsd").text.split()
    distinct = sorted(set(notice), key=notice.index)
    allowed = len(distinct) - -(-len(distinct) * 9 // 10)
    near = " ".join(w for w in notice if w not in distinct[:allowed])
    far = " ".join(w for w in notice if w not in distinct[: allowed + 1])
    docs = spark.createDataFrame([(1, near), (2, far)], "doc_id long, text string")
    found = {r.doc_id: {m.label for m in r.matches} for r in licenses.license_matches(docs).collect()}
    assert found == {1: {"bsd"}, 2: set()}


def test_license_join_equals_a_plain_one_when_templates_share_their_rarest_word(spark):
    rng = random.Random(9)
    vocabulary = "a b c d e f g h i j k l m n o".split()
    templates = [licenses.Template(f"t{n}", " ".join(["rare", *rng.sample(vocabulary, 6 + n)])) for n in range(4)]
    templates += [licenses.Template("exact", "rare a", exact=True), licenses.Template("other", "rare b", exact=True)]
    docs = [(i, " ".join(rng.choice([*vocabulary, "rare"]) for _ in range(rng.randint(0, 60)))) for i in range(80)]
    docs += [docs[3], docs[3], (3, "rare a rare b"), (90, None)]
    stride = max(len(t.text.split()) for t in templates)
    want = {}
    for doc, text in docs:
        words, labels = plain_words(text), set()
        for t in templates:
            tokens = t.text.split()
            if t.exact:
                labels |= {(t.label, i) for i in range(len(words)) if words[i : i + 2] == tokens}
            elif any(len(set(words[at : at + 2 * stride]) & set(tokens)) >= 0.8 * len(tokens) for at in range(0, len(words), stride)):
                labels.add((t.label, None))
        want.setdefault((doc, text), [0, labels])[0] += 1
    got = licenses.license_matches(spark.createDataFrame(docs, "doc_id long, text string"), tuple(templates), 0.8).collect()
    found = in_order((r.doc_id, r.n_words, r.copies, str(sorted({(m.label, m.at) for m in r.matches}, key=str))) for r in got)
    assert found == in_order((doc, len(plain_words(text)), n, str(sorted(labels, key=str))) for (doc, text), (n, labels) in want.items())


ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KEY = "AKIA" + "Z9Q2" * 4  # made up
SECRET_DOCS = [
    (1, f'é Password = "hunter2xyz" and token:abc, {KEY}.'),
    (2, "secret: token=abcdef; password=token : abcdefgh"),
    (3, None),
    (4, ""),
    (5, "word " * 3000 + "api_key=" + "0123456789abcdef" * 2 + " 😀 " + "deadbeef" * 3),
    (6, "plain prose with nothing to hide, not even a verylongwordwithoutanydigits"),
    (1, f'é Password = "hunter2xyz" and token:abc, {KEY}.'),
]


def test_known_secret_shapes_equal_a_plain_search(spark, documents):
    want = []
    for doc, text in SECRET_DOCS:
        t = text or ""
        found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(t) if len(m[1]) >= 6]
        found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        count = [sum(f[1] == i for f in found) for i in range(3)]
        want.append((doc, *count, hashlib.sha256(listed.encode()).hexdigest()))
    got = secrets.secret_report(spark, documents(SECRET_DOCS)).collect()
    assert in_order(tuple(r)[:5] for r in got) == in_order(want)


def test_randomness_tests_find_random_tokens_and_pass_words(spark):
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    tokens = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(40)]
    words = ["Donaudampfschifffahrtsgesellschaft", "some_long_function_name_for_tests", "zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz1"] * 20
    rows = [(i, f"see {t} here") for i, t in enumerate(tokens + words)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    hits = {r.doc_id for r in found.where(F.size("secrets") > 0).collect()}
    assert len([i for i in hits if i < len(tokens)]) >= 36
    assert not [i for i in hits if i >= len(tokens)]


def test_letter_pairs_are_shares_of_all_texts(spark):
    docs = spark.createDataFrame([(1, "Abab, ac-a\u00e9b"), (2, None), (3, ""), (4, "ABAB")], "doc_id long, text string")
    pairs = secrets.letter_pairs(docs)
    share = {a + b: 10 ** -pairs[26 * i + j] for i, a in enumerate("abc") for j, b in enumerate("abc")}
    even = secrets.EVEN_SHARE / 26
    assert share == pytest.approx({"aa": even, "ab": 0.9 * 4 / 5 + even, "ac": 0.9 / 5 + even, "ba": 0.9 + even, "bb": even, "bc": even} | dict.fromkeys(("ca", "cb", "cc"), 1 / 26))


def test_random_tokens_of_every_encoding_are_found_among_many_words(spark):
    rng = random.Random(8)
    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [small.upper() + "234567", small + digits, small.upper() + digits, small, small.upper(), small + small.upper()]
    # Made-up keys, one for each hundred ordinary long tokens.
    tokens = ["".join(rng.choice(a) for _ in range(32)) for a in alphabets for _ in range(20)]
    parts = "Report user_ account- Number/ window Filter gesellschaft versicherung election_ nombre/ gouvernement Value2 total".split()
    words = ["".join(rng.choice(parts) for _ in range(5)) for _ in range(100 * len(tokens))]
    docs = spark.createDataFrame(list(enumerate(tokens + words)), "doc_id long, text string")
    hits = {r.doc_id for r in secrets.find_secrets(docs).where(F.size("secrets") > 0).select("doc_id").collect()}
    for i in range(0, len(tokens), 20):
        assert len(hits & set(range(i, i + 20))) >= 18
    assert len([i for i in hits if i >= len(tokens)]) <= 2


def test_random_keys_of_any_length_are_found(spark):
    rng = random.Random(10)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # Made-up keys in both base64 alphabets.
    keys = [(n, "".join(rng.choice(letters + end) for _ in range(n))) for n in (40, 100, 400, 900, 2000, 4000) for end in ("+/", "-_") for _ in range(10)]
    docs = spark.createDataFrame([(i, f"see {k} here") for i, (_, k) in enumerate(keys)], "doc_id long, text string")
    hits = {r.doc_id for r in secrets.find_secrets(docs).where(F.size("secrets") > 0).collect()}
    for n in {n for n, _ in keys}:
        assert sum(i in hits for i, (length, _) in enumerate(keys) if length == n) >= 18


def test_very_long_tokens_and_many_secrets_take_seconds(spark):
    rng = random.Random(11)
    token = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/") for _ in range(1_000_000))
    many = " ".join(f"{rng.getrandbits(128):032x}" for _ in range(10_000))  # made up
    docs = spark.createDataFrame([(1, token), (2, many)], "doc_id long, text string")
    started = time.monotonic()
    found = {r.doc_id: r.n for r in secrets.find_secrets(docs).select("doc_id", F.size("secrets").alias("n")).collect()}
    assert found == {1: 1, 2: 10_000}
    assert time.monotonic() - started < 60


def test_redaction_masks_secrets_and_leaves_the_rest(spark):
    frame = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in SECRET_DOCS], DOCUMENTS)
    kept = {r.doc_id: r for r in secrets.redacted(frame).collect()}
    assert kept[1].text == "é [secret]\" and token:abc, [secret]."
    assert kept[1].n_chars == len(kept[1].text)
    assert kept[3].text is None and kept[6].text == SECRET_DOCS[5][1]
