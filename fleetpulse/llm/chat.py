"""Chat formatting: rows of turns become one training text for each conversation, with a mask of what to learn.

The template is ``<|start|>role<|message|>text<|end|>``.  Adjacent turns of one role share a message, with
``<|next|>`` between their texts.  Control strings inside texts and roles, those of other common templates included,
get a backslash after their first character, which :func:`unescape` takes out again.  Everything here is column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"
#: What follows the first character of <|, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """No control string is left; where backslashes already follow a first character, there is one more."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` got."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` of each conversation of ``turns`` (conv_id, turn, role, text).

    ``loss_spans`` has the start and length, in characters from 0, of every assistant text in ``formatted``.  Turns
    are ordered by ``turn``, nulls first, equal ones by role and text; repeated rows are turns of their own.  Null
    roles and texts are empty.  Rows without ``conv_id`` make one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    differs = lambda x, i: ~F.coalesce(F.when(i >= 0, F.get("turns", i)["role"]) == x["role"], F.lit(False))
    parts = F.transform("turns", lambda x, i: F.struct(
        F.when(differs(x, i - 1), F.concat(F.lit(START), escape(x["role"]), F.lit(MESSAGE))).otherwise(F.lit(NEXT)).alias("head"),
        escape(x["text"]).alias("text"),
        F.when(differs(x, i + 1), F.lit(END)).otherwise(F.lit("")).alias("tail"),
        (x["role"] == "assistant").alias("loss"),
    ))
    parted = sorted_turns.select("conv_id", parts.alias("parts"))
    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("parts", begun, lambda done, x: F.struct(
        (done["at"] + F.length(x["head"]) + F.length(x["text"]) + F.length(x["tail"])).alias("at"),
        F.when(x["loss"], F.array_append(done["spans"], F.struct((done["at"] + F.length(x["head"])).alias("start"), F.length(x["text"]).alias("length")))).otherwise(done["spans"]).alias("spans"),
    ), lambda done: done["spans"])
    text = F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["text"], x["tail"])), "")
    return parted.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns, as an array of ``role`` and ``text``, back from a formatted conversation."""
    quoted = lambda mark: mark.replace("|", r"\|")
    messages = F.filter(F.split(formatted, quoted(END)), lambda x: x != "")
    return F.flatten(F.transform(messages, lambda m: F.transform(
        F.split(F.get(F.split(m, quoted(MESSAGE)), F.lit(1)), quoted(NEXT)),
        lambda t: F.struct(unescape(F.substring(F.get(F.split(m, quoted(MESSAGE)), F.lit(0)), len(START) + 1, 2**31 - 1)).alias("role"), unescape(t).alias("text")),
    )))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def digests(turns: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what :func:`format_conversations` wrote, read back from it."""
    done = format_conversations(turns).withColumns({"turns": read_turns(F.col("formatted")), "loss": read_loss(F.col("formatted"), F.col("loss_spans"))})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
