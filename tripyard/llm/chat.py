"""Training text from conversations: one marked-up string and loss mask per conversation.

The template writes each run of adjacent turns of one role as::

    <turn role="user">first text<next>second text</turn>

followed by a line end. Inside texts and roles, ``&`` and ``<`` are written as
``&amp;`` and ``&lt;`` (in roles also ``>`` as ``&gt;``), so no text can imitate
a mark and every text can be read back exactly. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def _unescape(text: Column) -> Column:
    for mark, character in (("&gt;", ">"), ("&lt;", "<"), ("&amp;", "&")):
        text = F.replace(text, F.lit(mark), F.lit(character))
    return text


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of rows (conv_id, turn, role, text): conv_id, text, loss_mask.

    Turns are sorted by ``turn``; rows with equal or null ``turn`` are sorted by
    role and text, null first, and repeated rows all count. A null text or role
    is an empty one. Rows without ``conv_id`` form one conversation. Other
    columns are ignored, and no rows give no rows.

    ``loss_mask`` covers ``text`` from start to end in alternating lengths:
    ``skip`` characters without loss, then ``keep`` characters with loss, which
    are the texts of ``trained_role`` without any marks. It has one entry for
    each mark in the text.

    Each conversation becomes one string, so it must fit in one row.
    """
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    turn = F.transform(
        "turns",
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), _escape(F.coalesce(t["text"], F.lit(""))).alias("text")),
    )
    ordered = collected.select("conv_id", turn.alias("turns"))

    def begins(t: Column, i: Column) -> Column:
        return (i == 0) | (F.get("turns", i - 1)["role"] != t["role"])

    def ends(t: Column, i: Column) -> Column:
        return (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != t["role"])

    role = lambda t: F.replace(_escape(t["role"]), F.lit(">"), F.lit("&gt;"))
    marked = F.transform(
        "turns",
        lambda t, i: F.struct(
            F.when(begins(t, i), F.concat(F.lit('<turn role="'), role(t), F.lit('">'))).otherwise(F.lit("<next>")).alias("open"),
            t["text"].alias("text"),
            F.when(ends(t, i), F.lit("</turn>\n")).otherwise(F.lit("")).alias("close"),
            (t["role"] == trained_role).alias("trained"),
        ),
    )
    pieces = ordered.select("conv_id", marked.alias("pieces"))
    mask = F.flatten(
        F.transform(
            "pieces",
            lambda p: F.concat(
                F.array(
                    F.struct(
                        (F.length(p["open"]) + F.when(p["trained"], 0).otherwise(F.length(p["text"]))).alias("skip"),
                        F.when(p["trained"], F.length(p["text"])).otherwise(0).alias("keep"),
                    )
                ),
                F.when(p["close"] == "", F.array().cast("array<struct<skip:int,keep:int>>")).otherwise(
                    F.array(F.struct(F.length(p["close"]).alias("skip"), F.lit(0).alias("keep")))
                ),
            ),
        )
    )
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["open"], p["text"], p["close"])), "")
    return pieces.select("conv_id", text.alias("text"), mask.alias("loss_mask"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: conv_id, turns (array of role and text), loss_text.

    ``loss_text`` is the text under the loss mask, unescaped. A null text gives
    no turns and an empty loss text.
    """
    segments = F.slice(F.split(F.coalesce("text", F.lit("")), "<"), 2, 2147483647)
    loss = F.zip_with("segments", "loss_mask", lambda s, m: F.when(m["keep"] > 0, F.right(s, m["keep"])).otherwise(""))
    runs = F.split(F.coalesce("text", F.lit("")), "</turn>\n")

    def texts(run: Column) -> Column:
        opening = F.substring_index(run, '">', 1)
        role = _unescape(F.substr(opening, F.lit(len('<turn role="') + 1)))
        body = F.substr(run, F.length(opening) + 3)
        return F.transform(F.split(body, "<next>"), lambda t: F.struct(role.alias("role"), _unescape(t).alias("text")))

    split = formatted.select("conv_id", "loss_mask", segments.alias("segments"), runs.alias("runs"))
    return split.select(
        "conv_id",
        F.flatten(F.transform(F.slice("runs", 1, F.size("runs") - 1), texts)).alias("turns"),
        _unescape(F.array_join(loss, "")).alias("loss_text"),
    )
