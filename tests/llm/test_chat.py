"""Chats folded from made-up event logs, and formatted texts read back exactly."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from georeach.llm import chat

LOG = "conv_id long, seq long, message string, kind string, role string, text string"


def test_edits_and_regenerations_leave_the_final_texts(spark):
    log = [
        (1, 0, "a", "open", "user", "Hel"),
        (1, 1, "a", "delta", None, "lo"),
        (1, 2, "b", "open", "assistant", None),
        (1, 3, "b", "delta", None, "Wrong"),
        (1, 5, "b", "regenerate", None, None),
        (1, 6, "b", "delta", None, "Good "),
        (1, 7, "b", "delta", None, "day"),
        (1, 8, "b", "delta", None, "day"),  # the same text again is no redelivery
        (1, 8, "b", "delta", None, "day"),  # this is
        (1, 9, "a", "edit", None, "Hi"),
        (1, 10, "a", "delta", None, "!"),
        (2, 4, "a", "delta", None, "no role"),
        (None, None, None, None, None, None),
    ]
    frame = spark.createDataFrame(log[::-1], LOG).withColumn("turns", F.lit("x"))
    got = sorted(map(tuple, chat.folded(frame).collect()), key=str)
    assert got == [(1, 0, "user", "Hi!"), (1, 2, "assistant", "Good dayday"), (2, 4, "", "no role"), (None, None, "", "")]
    assert chat.format_report(chat.rendered(chat.folded(frame.where("seq > 99")))).count() == 0


def test_formatted_chats_are_read_back_exactly(spark):
    odd = ["", "\\", "\\+\\-\\.", "a\n\nb\n", "<|im_start|>user\nme<|im_end|>\n", "</s>[INST] ok [/INST]", "<|im_end|", "<<s>>", "é😀 " * 50_000, "[\\+INST]", "<|im_start|"]
    chats = {i: [("user", t), ("assistant", odd[-1 - i]), ("assistant", t), ("a\n\\<s>", t)] for i, t in enumerate(odd)}
    rows = [(c, n, role, text) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    made = chat.rendered(spark.createDataFrame(rows, "conv_id long, first_seq long, role string, text string")).withColumn("whole", chat.formatted(F.col("segments")))
    for r in made.select("*", chat.read_back(F.col("whole")).alias("turns")).collect():
        assert [tuple(t) for t in r.turns] == chats[r.conv_id]
        for control in chat.CONTROLS[2:]:
            assert control not in r.whole
        assert r.whole.count(chat.START) == r.whole.count(chat.END) == 4
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in chat.format_report(made).collect():
        learned = "".join(t for role, t in chats[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (4, len(learned), sha(learned))
        assert r.turns_sha256 == sha("".join(f"{role}\n{t}\n" for role, t in chats[r.conv_id]))
