"""All stages in turn over a small made-up corpus in which each stage has something to do."""

from __future__ import annotations

import random

import corpus_pipeline

from .conftest import DOCUMENTS


def test_each_stage_takes_what_is_its_own(spark, tables):
    rng = random.Random(13)
    words = "stone river of the and light under houses walked slowly morning field near garden old".split()
    prose = lambda n=80: " ".join(rng.choice(words) for _ in range(n)) + "."
    benchmark = prose(30)
    rows = [(i, prose(), "clean") for i in range(300)]
    rows += [(i, prose().upper().replace(" ", "!! "), "junk") for i in range(300, 330)]
    rows += [(i, rows[i - 400][1], "copy") for i in range(400, 420)]
    rows += [(i, f"{prose()} {benchmark} {prose()}", "leak") for i in range(500, 510)]
    rows += [(i, f"{prose()} password: hunter2xyz {prose()}", "secret") for i in range(600, 610)]  # a made-up password
    full = [(i, text, "en", "web", len(text)) for i, text, _ in rows]
    root = tables(documents=(full, DOCUMENTS), benchmark=([(1, benchmark)], "item_id long, text string"))
    kind = {i: k for i, _, k in rows}
    out = corpus_pipeline.run(spark, root).collect()
    kept = [kind[r.doc_id] for r in out]
    assert len({r.doc_id for r in out}) == len(out)
    assert not {"copy", "leak"} & set(kept) and kept.count("junk") <= 2
    assert kept.count("clean") >= 0.6 * 300
    assert all("hunter2xyz" not in r.text for r in out)
    assert {r.text for r in out if kind[r.doc_id] == "clean"} <= {text for _, text, _ in rows}
