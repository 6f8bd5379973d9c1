"""Chat training texts from event logs, in DataFrame operations only.

A log holds what happened to each message of a conversation: its start, streamed pieces,
edits and regenerations. Folding it gives the final messages, which a template turns into one
text with a loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into one row per message: conv_id, message, first_seq, role, text.

    Events have ``conv_id``, ``seq``, ``message``, ``kind``, ``role`` and ``text``; other columns
    are ignored. ``delta`` adds its text, ``edit`` replaces all text so far, ``regenerate`` drops
    it, and other kinds, such as ``start``, only name the role. Events count in the order of
    ``seq``, equal ones by kind and text. The first role that is not null holds; without one it
    is empty. Null texts are empty, and null ids are ids like any other.
    """
    event = F.struct("seq", "kind", "text", "role")
    folded = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    afresh = lambda e: F.coalesce(e.kind.isin("edit", "regenerate"), F.lit(False))
    # Position of the last event that starts the text afresh; 0 if there is none.
    last = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(afresh(e), i))), F.lit(0))
    roles = F.transform(F.filter("log", lambda e: e.role.isNotNull()), lambda e: e.role)
    return (folded.withColumn("last", last)
            .select("conv_id", "message", F.col("log")[0].seq.alias("first_seq"),
                    F.coalesce(F.get(roles, F.lit(0)), F.lit("")).alias("role"),
                    F.concat_ws("", F.transform(
                        F.filter("log", lambda e, i: (i >= F.col("last")) & e.kind.isin("delta", "edit")),
                        lambda e: e.text)).alias("text")))


def _escaped(text: Column) -> Column:
    """No control string is left in the text: a backslash parts its first two characters."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(messages: DataFrame) -> DataFrame:
    """Render each conversation: conv_id, formatted, loss_spans.

    Messages follow each other by ``first_seq``, then ``message``. ``loss_spans`` has an entry for
    each turn: null, or for an assistant's turn the part of it that is learned, as ``start`` (from
    1, after the turn's opening mark) and ``length``.
    """
    turns = F.array_sort(F.collect_list(F.struct("first_seq", "message", "role", "text")))
    ready = (messages.withColumns({"text": _escaped(F.col("text")),
                                   "role": F.replace(_escaped(F.col("role")), F.lit("\n"), F.lit("\\\n"))})
             .groupBy("conv_id").agg(turns.alias("turns")))
    return ready.select(
        "conv_id",
        F.concat_ws("", F.transform("turns", lambda t: F.concat(F.lit(TURN), t.role, F.lit("\n"), t.text, F.lit(END))))
        .alias("formatted"),
        F.transform("turns", lambda t: F.when(t.role == LEARNED_ROLE, F.struct(
            (F.length(t.role) + 2).alias("start"), F.length(t.text).alias("length")))).alias("loss_spans"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read rendered conversations back: conv_id, turns (role and text each), loss_text, formatted."""
    parts = F.split("formatted", r"<\|im_start\|>")
    parts = F.slice(parts, F.lit(2), F.size(parts) - 1)
    role = lambda p: F.regexp_extract(p, r"(?s)^((?:[^\\\n]++|\\.)*+)\n", 1)
    turns = F.transform(parts, lambda p: F.struct(
        _plain(role(p)).alias("role"),
        _plain(F.substring(p, F.length(role(p)) + 2, F.length(p) - F.length(role(p)) - 1 - len(END))).alias("text")))
    learned = F.zip_with(parts, "loss_spans", lambda p, s: _plain(F.substring(p, s.start, s.length)))
    return chats.select("conv_id", turns.alias("turns"), F.concat_ws("", learned).alias("loss_text"), "formatted")
