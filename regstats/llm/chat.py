"""Conversations to training text with a loss mask, in Spark expressions only.

Turns are sorted within their conversation, and neighbouring turns of one role become
one message::

    <turn user>first text<more>second text</turn><turn assistant>answer</turn>

Control marks always begin with ``<``. In roles and texts, ``\\``, ``<`` and ``>`` are
written ``\\b``, ``\\l`` and ``\\g``, so no text can hold a mark and every text can be
read back. Only assistant texts count for the loss, without the marks around them.

Defined results: a null text or role is read back as empty; turns with equal or null
numbers are ordered by role and text (null numbers first); repeated rows stay; a row with
a null conversation id is a conversation of its own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOSS_ROLE = "assistant"
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` are the pieces of ``formatted`` in order, each with ``loss``: whether a
    model learns from it.
    """
    row = F.struct(
        F.col(turn).alias("turn"),
        escape(F.coalesce(F.col(role).cast("string"), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("text"),
    )
    rows, known = turns.select(F.col(conversation), row.alias("t")), F.col(conversation).isNotNull()
    gathered = rows.where(known).groupBy(conversation).agg(F.sort_array(F.collect_list("t")).alias("turns"))
    gathered = gathered.unionByName(rows.where(~known).select(conversation, F.array("t").alias("turns")))
    # Each turn beside the one before and after it: a change of role opens or closes a message.
    size = F.size("turns")
    roles = F.transform("turns", lambda t: t["role"])
    none = F.array(F.lit(None).cast("string"))
    beside = F.arrays_zip(
        F.col("turns").alias("t"),
        F.concat(none, F.slice(roles, 1, size - 1)).alias("before"),
        F.concat(F.slice(roles, 2, size), none).alias("after"),
    )

    def pieces(x: Column) -> Column:
        t = x["t"]
        opening = F.when(t["role"].eqNullSafe(x["before"]), F.lit("<more>")).otherwise(F.concat(F.lit("<turn "), t["role"], F.lit(">")))
        closing = F.when(t["role"].eqNullSafe(x["after"]), F.lit("")).otherwise(F.lit("</turn>"))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(t["text"].alias("text"), (t["role"] == LOSS_ROLE).alias("loss")),
            F.struct(closing.alias("text"), F.lit(False).alias("loss")),
        )

    segments = F.flatten(F.transform(beside, pieces))
    out = gathered.select(F.col(conversation), segments.alias("segments"))
    return out.select(conversation, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation holds, in order."""
    messages = F.filter(F.split(formatted, "</turn>", -1), lambda m: m != "")

    def turns(message: Column) -> Column:
        parts = F.split(message, "<more>|>", -1)  # the opening mark, then the texts
        role = unescape(F.substring(F.substring_index(message, ">", 1), 7, 1 << 30))
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Number and digests of the turns and of the text under the loss mask, read back from the output."""
    read = formatted.select(
        conversation,
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
