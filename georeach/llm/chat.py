"""Training text from the event logs of chats.

A chat is logged as events: a message is opened, its text streams in as deltas,
an edit replaces it, and a regeneration throws it away and streams a new one.
Logs are dealt out by conversation, each message's events are sorted by sequence number
and folded into its final text, and the messages are rendered as marked turns.

Marks and other control strings that occur inside a text are escaped, so that a
tokenizer takes no user's text for a mark and the messages can be read back
exactly. Every backslash of the output begins an escape:
"\\-" is a backslash, "\\+" parts a control string, and "\\." is a line break in a role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import let

START, END = "<|im_start|>", "<|im_end|>\n"
# Strings that common chat templates and tokenizers give a meaning.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLES = ("assistant",)  # whose texts a model is trained to write

# Kinds of events. An edit and a regeneration end all text before them.
OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"


def escaped(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\-"))
    for control in CONTROLS:
        out = F.replace(out, F.lit(control), F.lit(f"{control[0]}\\+{control[1:]}"))
    return out


def unescaped(text: Column) -> Column:
    for code, plain in (("\\+", ""), ("\\.", "\n"), ("\\-", "\\")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def folded(log: DataFrame) -> DataFrame:
    """(conv_id, first_seq, role, text) of every message in its final state.

    `log` has (conv_id, seq, message, kind, role, text): `message` tells the
    messages of a conversation apart. The role is that of the first event that
    names one. Events that arrive twice count once, whatever the order of rows.
    A null text is empty, and so is a role that no event names. A null seq
    comes first. Events without a conv_id are a conversation of their own.
    """
    event = F.struct("seq", F.col("kind").isin(EDIT, REGENERATE).alias("restarts"), "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    messages = log.repartition("conv_id").groupBy("conv_id", "message").agg(F.array_distinct(F.sort_array(F.collect_list(event))).alias("events"))
    last = F.array_max(F.transform("events", lambda e, i: F.when(e["restarts"], i).otherwise(0)))
    kept = F.slice("events", last + 1, F.size("events"))
    role = F.get(F.filter("events", lambda e: e["role"].isNotNull()), F.lit(0))["role"]
    return messages.select(
        "conv_id", F.col("events")[0]["seq"].alias("first_seq"), F.coalesce(role, F.lit("")).alias("role"), F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text")
    )


def rendered(messages: DataFrame) -> DataFrame:
    """(conv_id, segments) of every conversation; their texts, joined, are the formatted chat.

    A segment is (text, loss); those under the loss hold nothing but one text
    of a learned role. Messages stand in the order of `first_seq`. A
    conversation becomes one row, as it is one training example.
    """
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first_seq", "role", "text"))).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    role = lambda t: F.replace(escaped(t["role"]), F.lit("\n"), F.lit("\\."))
    marked = lambda t: F.array(
        segment(F.concat(F.lit(START), role(t), F.lit("\n")), F.lit(False)),
        segment(escaped(t["text"]), t["role"].isin(*LEARNED_ROLES)),
        segment(F.lit(END), F.lit(False)),
    )
    return turns.select("conv_id", F.flatten(F.transform("turns", marked)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole text of a rendered conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_back(text: Column) -> Column:
    """The (role, text) of every turn of a formatted chat."""
    turn = lambda part: let(
        F.substring_index(part, "\n", 1),
        lambda role: F.struct(
            unescaped(role).alias("role"),
            unescaped(F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))).alias("text"),
        ),
    )
    return F.transform(F.filter(F.split(text, rf"\Q{START}\E"), lambda part: part != ""), turn)


def format_report(chats: DataFrame) -> DataFrame:
    """Per rendered conversation, read back from it: its turns, what is under the loss, and their digests."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    read = chats.select("conv_id", formatted(F.col("segments")).alias("text"), learned.alias("learned")).withColumn("turns", read_back(F.col("text")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
