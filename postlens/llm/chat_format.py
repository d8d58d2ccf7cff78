"""Formatting conversations for training, in plain relational steps.

The turns of a conversation are collected and sorted; neighbours of the same role share one marked turn;
the parts are concatenated. ``&`` and ``<`` inside texts are escaped, so no text can imitate a mark and every
conversation can be read back exactly. All work is done by Spark's own functions.

    <turn user>
    first message<next/>second message</turn>
    <turn assistant>
    answer</turn>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import once

END, NEXT = "</turn>\n", "<next/>"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column, role: bool = False) -> Column:
    """``text`` without characters that marks begin with; in a role also without those that end them."""
    for plain, escaped in ESCAPES if role else ESCAPES[:2]:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text", learn: str = "assistant") -> DataFrame:
    """``(conversation, segments, formatted)``, one row per conversation.

    ``segments`` are the parts of ``formatted`` in order, each with ``loss``: whether a model learns to write
    it, which holds for the texts of the role ``learn`` and for no marks. Null roles and texts are empty;
    rows of equal ``order`` go by role and text; repeated rows are turns of their own. Rows without a
    conversation form one together. A conversation has to fit into a row.
    """
    empty = F.lit("")
    turn = F.struct(F.col(order).alias("order"), F.coalesce(F.col(role), empty).alias("role"),
                    F.coalesce(F.col(text), empty).alias("text"))
    collected = turns.groupBy(conversation).agg(F.collect_list(turn).alias("turns"))

    def parts(all_turns: Column) -> Column:
        def one(t: Column, i: Column) -> Column:
            joins = (i > 0) & F.coalesce(F.get(all_turns, i - 1)["role"] == t["role"], F.lit(False))
            goes_on = F.coalesce(F.get(all_turns, i + 1)["role"] == t["role"], F.lit(False))
            head = F.when(joins, F.lit(NEXT)).otherwise(F.concat(F.lit("<turn "), escape(t["role"], True), F.lit(">\n")))
            tail = F.when(goes_on, empty).otherwise(F.lit(END))
            return F.array(*[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in (
                (head, F.lit(False)), (escape(t["text"]), t["role"] == learn), (tail, F.lit(False)))])

        return F.flatten(F.transform(all_turns, one))

    formatted = collected.select(conversation, once(F.sort_array("turns"), parts).alias("segments"))
    return formatted.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns that a formatted conversation was made of."""
    marked = F.filter(F.split(formatted, END), lambda turn: turn != "")

    def turns(turn: Column) -> Column:
        role = unescape(F.regexp_extract(turn, r"\A<turn ([^>]*)>\n", 1))
        texts = F.split(F.regexp_replace(turn, r"\A<turn [^>]*>\n", ""), NEXT)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(marked, turns))


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Digests of formatted conversations, read back from their text and loss mask, for comparing corpora.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_sha256`` the texts under
    the mask with nothing between them.
    """
    def of_turns(turns: Column) -> Column:
        lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
        return F.struct(F.size(turns).cast("long").alias("n"), F.sha2(F.array_join(lines, ""), 256).alias("sha256"))

    def of_loss(loss: Column) -> Column:
        return F.struct(F.length(loss).cast("long").alias("chars"), F.sha2(loss, 256).alias("sha256"))

    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"])
    read = formatted.select(conversation, once(read_turns(F.col("formatted")), of_turns).alias("t"),
                            once(unescape(F.array_join(learned, "")), of_loss).alias("l"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(conversation, F.col("t.n").alias("n_turns"), F.col("t.sha256").alias("turns_sha256"),
                       F.col("l.chars").alias("loss_chars"), F.col("l.sha256").alias("loss_sha256"), "formatted_chars")
