"""Vector search, SimHash, archives, extraction, language, quality and mixing on small built tables.

All rows are made up for these tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from georeach.llm import extraction, language, mixing, nearest, quality, simhash, warc

from .conftest import DOCUMENTS, in_order

PAGES = "page_id long, url string, html string"


def test_top_k_equals_brute_force_with_ties_and_bad_vectors(spark, tables):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 9)]) for i in range(300)]
    rows += [(i, rows[40][1]) for i in range(300, 360)]  # one very common vector
    rows += [(400, None), (401, [0.1, None]), (420, [float("nan")] * 9), (402, [float("inf")] * 9), (None, rows[1][1]), rows[20]]
    good = {i: [int(np.floor(64 * np.float32(x).astype(float))) for x in v] for i, v in rows[:360]}
    want = []
    for q in (i for i in good if i % 20 == 0):
        scores = sorted((-int(np.dot(good[q], v)), i) for i, v in good.items() if i != q)[:20]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    root = tables(embeddings=(rows, "vec_id long, embedding array<float>"))
    assert in_order(nearest.similar_vectors(spark, root).collect()) == in_order(want)


def test_large_components_score_exactly(spark, tables):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 10.0 ** rng.integers(0, 7), 9)]) for i in range(200)]
    rows += [(i, [*rows[0][1][:8], rows[0][1][8] + 1 / 64]) for i in range(200, 240)]
    good = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] for i, v in rows}
    want = []
    for q in (i for i in good if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v, strict=True)), i) for i, v in good.items() if i != q)[:20]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    root = tables(embeddings=(rows, "vec_id long, embedding array<float>"))
    assert in_order(nearest.similar_vectors(spark, root).collect()) == in_order(want)


def test_top_k_of_few_or_no_vectors(spark):
    few = nearest.quantized(spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in nearest.top_k(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1, 2048)]
    none = few.where("vec_id > 5")
    assert nearest.top_k(none, none).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, documents):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(n))
    base = text(400)
    docs = [(i, text(rng.randint(1, 40))) for i in range(60)]
    docs += [(i, " ".join(w if rng.random() > 0.01 else "new" for w in base.split())) for i in range(100, 160)]
    docs += [(70, None), (71, ""), (72, " \t"), (73, "ÉA É"), (None, base), (61, base), (61, base), (80, "x y " * 9000)]
    prints = [plain_fingerprint(t) for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(docs, group) if h == g and d is not None), default=None) for g in group}
    want = [(d, f"{p:016x}", smallest[g]) for (d, _), p, g in zip(docs, prints, group)]
    assert in_order(simhash.near_duplicate_report(spark, documents(docs)).collect()) == in_order(want)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, fingerprint string")
    kept = simhash.without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))


def all_pairs_roots(prints):
    """The smallest member of each fingerprint's component, by comparing all pairs."""
    root = {p: p for p in prints}
    for a in prints:
        for b in [b for b in prints if root[a] != root[b] and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {p: new if r == old else r for p, r in root.items()}
    return root


def test_linked_fingerprints_equal_all_pairs(spark):
    rng = random.Random(5)
    signed = lambda p: p - 2**64 if p >= 2**63 else p
    flipped = lambda p, n: p ^ sum(1 << i for i in rng.sample(range(64), n))
    prints = set()
    for _ in range(12):
        at = rng.getrandbits(64)
        prints.add(at)
        for _ in range(25):  # a chain that drifts away, with side branches
            at = flipped(at, rng.choice((2, 3, 3, 4)))
            prints |= {at, flipped(at, 3), flipped(at, 4)}
    prints = sorted(map(signed, prints))
    found = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert {r["fingerprint"]: r["root"] for r in found.collect()} == all_pairs_roots(prints)


def test_links_of_a_dense_cloud_grow_with_its_size(spark):
    rng = random.Random(6)
    centre = 0x0123456789ABCDEF
    prints = {centre} | {centre ^ sum(1 << i for i in rng.sample(range(64), rng.choice((1, 2, 3)))) for _ in range(10_000)}
    frame = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    assert simhash.pairs_with_representatives(frame).count() <= 8 * len(prints)
    first = simhash.with_roots(frame, simhash.star_edges(simhash.pairs_with_representatives(frame)))
    assert simhash.pairs_between(first).count() <= len(prints)
    assert simhash.linked_fingerprints(frame).select("root").distinct().count() == 1


def test_different_texts_under_one_id_all_stay(spark):
    rows = [(1, "a stone lies in the river"), (1, "two birds sat upon a wire all day"), (1, "nothing else was said that evening"), (1, "a stone lies in the river")]
    rows += [(None, "a lone text without any id at all"), (None, "a lone text without any id at all"), (None, "a stone lies in the river"), (2, None), (3, "")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    kept = simhash.without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(map(tuple, kept.select("doc_id", "text").collect()), key=str) == sorted([*rows[:3], rows[4], rows[7]], key=str)
    assert simhash.without_near_duplicates(frame.where("doc_id > 9")).count() == 0


def test_archives_round_trip(spark, tables):
    pages = [(3, "http://a.example/ x", "<p>é</p>"), (1, "http://b.example/", "<p>é</p>"), (2, None, None), (5, "u", ""), (6, "u", "a\r\n\r\n\r\nWARC/1.1\r\nb")]
    pages += [(7, "u", "x" * 200_000), (None, "u", "<p>é</p>"), (None, "u", "alone")]
    first = {"<p>é</p>": 1, "": 2}
    want = []
    for page, _, html in pages:
        html = html or ""
        payload, response = html.encode(), first.get(html, page)
        same = page == response
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page, len(payload), digest, "response" if same else "revisit", None if same else response))
    assert in_order(warc.archived_pages(spark, tables(pages=(pages, PAGES))).collect()) == in_order(want)


def test_extraction_keeps_the_article_alone(spark, tables):
    page = (
        "<html><head><title>T</title><script>var a='</p><p>no</p>';</script><style>p{}</style></head><body><nav><a href='/'>Home</a></nav>"
        "<article><h1>Caf&eacute; &amp; bar</h1><p>One\n  <b>t</b>wo<br>three<p>Ja.</p><!-- <p>no</p> --></article>"
        "<div class='comments'><p>I liked this very much, thank you all</p></div><footer>&copy; me</footer>"
    )
    pages = [(1, "u", page), (2, "v", None), (3, "w", ""), (4, "x", "<p"), (1, "u", page), (5, "y", "<article><p>" + "long " * 50_000 + "</article>")]
    got = {r.page_id: r for r in extraction.page_texts(spark, tables(pages=(pages, PAGES))).collect()}
    assert got[1].text == "Café & bar\nOne two three\nJa."
    assert got[2].text == got[3].text == ""
    assert got[5].n_chars == len("long " * 50_000) - 1
    assert len(got) == 5


def test_extraction_keeps_articles_in_wrappers_named_for_their_layout(spark, tables):
    text = "The mill stood by the river for two hundred years before the water rose and took its wheel away"
    article = f"<header class='entry-header'><h1>The old mill</h1></header><p>{text}.</p><p>{text}, they say.</p>"
    side = f"<div class='site-footer'><p>{text}.</p></div>"
    pages = [
        f"<body class='single no-sidebar'><article>{article}</article>{side}",
        f"<body><div class='has-sidebar'><article>{article}</article></div>{side}",
        f"<body><article class='post comments-open'>{article}</article>{side}",
        f"<body class='sidebar'><main class='widget'>{article}</main>{side}",
        f"<body><article><div class='page-header'><h1>The old mill</h1></div><p>{text}.</p><p>{text}, they say.</p></article>{side}",
    ]
    got = extraction.page_texts(spark, tables(pages=([(i, "u", p) for i, p in enumerate(pages)], PAGES))).collect()
    assert [r.text for r in got] == [f"The old mill\n{text}.\n{text}, they say."] * len(pages)


def test_extraction_keeps_articles_in_forms_and_after_missing_end_tags(spark, tables):
    text = "The mill stood by the river for two hundred years before the water rose and took its wheel away"
    parts = f"<h1>The old mill</h1><p>{text}.</p><p>{text}, they say.</p>"
    ask = "<form><label>Your name</label><p>Write to us about this page.</p></form>"
    pages = [
        f"<body><form id='f'><nav><a href='/'>Home</a></nav><article>{parts}</article></form>",
        f"<body><form id='f'><div>{parts}</div></form>",
        f"<body><nav><a href='/'>Home</a><article>{parts}</article>",
        f"<body><article>{parts}{ask}</article>{ask}",
        f"<body><div><nav><a href='/'>Home</a></div><main>{parts}</main></nav>",
    ]
    got = extraction.page_texts(spark, tables(pages=([(i, "u", p) for i, p in enumerate(pages)], PAGES))).collect()
    assert [r.text for r in got] == [f"The old mill\n{text}.\n{text}, they say."] * len(pages)


def test_broken_markup_takes_time_in_proportion(spark):
    n = 1_000_000
    pieces = ["<a ", "<a '", '<a "x', "<", "</", "<p", "<div>", "<!", "<!--", "<p a='", "&amp", "<title>", "<b x=\"'>", "<form>"]
    started = time.process_time()
    for piece in pieces:
        extraction.blocks(piece * (n // len(piece)))
    extraction.blocks("<div>" * 100_000 + "</p>" * 100_000 + "</div>" * 100_000)
    assert time.process_time() - started < 60
    assert extraction.blocks("a < b <c d='> <p>e</p> f")[-1][0].endswith("f")


def test_languages_are_told_apart_and_mixed(spark, tables):
    words = {"en": "the cat and this dog with three other fish", "de": "der hund und eine katze mit drei anderen fischen", "fr": "le chien et une chatte avec trois autres poissons"}
    rng = random.Random(4)
    text = lambda lang, n=60: " ".join(rng.choice(words[lang].split()) for _ in range(n))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(words) * 60)]
    rows += [(900, None, "en"), (901, "12 34!", "en"), (902, text("de", 200) + " " + text("fr", 90), None), (None, text("en"), None), (903, "", None)]
    full = [(i, t, lang, "web", 0) for i, t, lang in rows]
    got = language.document_languages(spark, tables(documents=(full, DOCUMENTS))).collect()
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].lang_pred == lang for i, _, lang in rows[:180])
    assert [by_id[i].lang_pred for i in (900, 901, 903)] == ["und"] * 3
    assert by_id[902].lang_pred == "de" and by_id[902].languages == "de,fr" and 0.5 < by_id[902].score < 0.85
    assert any(r.held_out for r in got) and len(got) == len(rows)


def test_quality_rejects_junk_without_labels(spark):
    rng = random.Random(6)
    prose = lambda: " ".join(rng.choice("stone river of the and light under houses walked slowly".split()) for _ in range(60)) + "."
    junk = [lambda: prose().upper().replace(" ", "!! "), lambda: prose().replace(" ", "$$$ "), lambda: "word " * 80, lambda: prose().replace(" ", " | ")]
    rows = [(i, junk[i % 4]() if i % 5 == 0 else prose(), i % 5 != 0, "x") for i in range(400)]
    odd = [(900, None, True, "x"), (901, "", True, "x"), (902, "Short.", True, "x"), rows[1]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, good boolean, quality_score string")
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert kept.where("not good").count() <= 2
    assert kept.where("good").count() == 324


def test_label_model_weighs_labellers_by_agreement():
    good = quality.label_model({"111": 900, "011": 40, "101": 30, "001": 20, "222": 10})
    assert good["111"] > 0.9 and good["222"] > 0.5
    assert max(good["011"], good["101"], good["001"]) < 0.2


def test_mixing_meets_the_marginals(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randint(5, 40), rng.choice(["en"] * 4 + ["de"]), rng.choice(["a"] * 6 + ["b", "c"]), "x") for i in range(6000)]
    rows += [(9001, None, "en", "a", "x"), (9002, "w", None, None, "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens string")
    sample = mixing.mixed(docs, {"source": 0.5, "lang": 0.8, "topic": 1.0}, keep=0.4).cache()
    assert sample.columns[:5] == docs.columns
    total = {g: n for g, n in docs.groupBy("source").agg(F.sum(F.size(F.split("text", " ")) - 1)).collect() if g}
    raised = {g: n**0.5 for g, n in total.items()}
    kept = {r[0]: r[1] for r in sample.groupBy("source").agg(F.sum("mix_tokens")).collect()}
    for g in total:
        assert abs(kept[g] - raised[g] / sum(raised.values()) * sum(total.values()) * 0.4) < 0.12 * sum(total.values()) * 0.4
    assert sample.where("mix_probability > 1").count() == 0
    assert mixing.mixed(docs.where("doc_id < 0")).count() == 0


def test_mixing_gives_what_small_groups_lack_to_the_others(spark):
    rows = [(s, lang, topic, 1 + n * m * k) for s, n in (("a", 90), ("b", 40), ("c", 9)) for lang, m in (("en", 50), ("de", 9), ("es", 2)) for topic, k in (("general", 30), ("legal", 1))]
    cells = spark.createDataFrame([r for r in rows if r[:2] != ("c", "de")], "source string, lang string, topic string, tokens long")
    exponents = {"source": 0.7, "lang": 0.7, "topic": 0.9}
    got = mixing.rake(cells, exponents, 0.75).toPandas()
    total, got["kept"] = got.tokens.sum(), got.tokens * got.probability
    assert got.probability.max() <= 1
    assert abs(got.kept.sum() - 0.75 * total) < 0.005 * total
    lacking = 0
    for dim, power in exponents.items():
        have, kept = got.groupby(dim).tokens.sum(), got.groupby(dim).kept.sum()
        target = have**power / (have**power).sum() * 0.75 * total
        lacking += (target > have).sum()
        assert (kept >= np.minimum(target, have) - 0.005 * total).all()
    assert lacking >= 3


def test_mixing_to_given_weights_and_of_its_own_output(spark):
    rows = [(i, "w " * 10, lang, "a" if i % 2 else "b", "kept") for i, lang in enumerate((["en"] * 6 + ["de"] * 3 + ["fr"]) * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens string")
    weights = {"lang": {"en": 1, "de": 1}, "source": {"a": 3, "b": 1}}
    sample = mixing.mixed(docs, keep=0.4, weights=weights)
    for dim, given in weights.items():
        got = dict(sample.groupBy(dim).count().collect())
        assert got.keys() == given.keys()
        for g, w in given.items():
            assert abs(got[g] / sum(got.values()) - w / sum(given.values())) < 0.06
    again = mixing.mixed(sample, weights={"lang": {"en": 1}})
    assert again.columns == sample.columns and {r[0] for r in again.select("tokens").distinct().collect()} == {"kept"}
    assert [r[0] for r in again.select("lang").distinct().collect()] == ["en"]


def test_mixing_warns_of_targets_that_exclude_each_other(spark):
    cells = spark.createDataFrame([("a", "en", "x", 100), ("b", "de", "x", 100)], "source string, lang string, topic string, tokens long")
    with pytest.warns(UserWarning, match="miss theirs"):
        mixing.rake(cells, mixing.EXPONENTS, 0.5, {"source": {"a": 9, "b": 1}, "lang": {"en": 1, "de": 9}})
