"""Chat examples by prefix and target: every assistant turn becomes an example
of its own, with all turns before it as context and only that reply trainable.

A turn is written as `<|role|>text<|end|>` and a line break. A backslash breaks
these marks where a text or role holds them, and is doubled where it stands
itself, so the texts can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """Examples of `conversations` (conv_id, turn, role, text): conv_id, example
    (from 0), text, and where its trainable characters lie (loss_start,
    loss_chars, counted in code points).

    Turns are in order of `turn`, then role and text; nulls come first and null
    roles and texts are empty. Repeated rows are turns like others. Turns after
    the last reply are an example in which nothing is trainable, so no turn is lost."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    shown = F.transform("turns", lambda t: F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>"), escape(t["text"]), F.lit(END)))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda k: (F.get("turns", k - 1)["role"] == "assistant") | (k == F.size("turns")))
    examples = turns.select("conv_id", "turns", shown.alias("shown"), F.posexplode(ends).alias("example", "end"))
    last = F.get("turns", F.col("end") - 1)
    reply = F.when(last["role"] == "assistant", F.length(escape(last["text"]))).otherwise(0)
    text = F.array_join(F.slice("shown", F.lit(1), F.col("end")), "")
    return (examples.select("conv_id", "example", text.alias("text"), reply.cast("long").alias("loss_chars"))
            .select("conv_id", "example", "text", (F.length("text") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text:
    the number and SHA-256 of its turns (role, line break, text, line break),
    the length and SHA-256 of all trainable text, and the length of all examples."""
    loss = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_chars")))
    # The last example holds every turn.
    found = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))), lambda x: x["loss"]), "").alias("loss"),
    )
    parts = F.filter(F.split("text", r"<\|end\|>\n"), lambda x: x != "")
    read = F.transform(parts, lambda t: F.concat(unescape(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>", 1)), F.lit("\n"), unescape(F.regexp_replace(t, r"(?s)^<\|.*?\|>", "")), F.lit("\n")))
    return found.select(
        "conv_id", F.size(parts).cast("long").alias("n_turns"), F.sha2(F.array_join(read, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
