"""Training text from logs of chat events.

A log holds what a chat service streams: pieces of a message (``delta``), a new
text for a message (``edit``), or the start of another attempt at it
(``regenerate``).  Each conversation's events are sorted and folded into its
final messages, which are then written in a template of control strings.  Texts
may hold such strings themselves; they get a mark that is taken off when read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that models take as control tokens; none may stand in a text as it is.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Stands after a control string's first character in texts: an invisible word joiner.
MARK = "\u2060"
#: What follows the first character of a control string.
REST = "|".join(re.escape(c[1:]) for c in sorted(CONTROL, key=len, reverse=True))
#: Kinds of events after which what the message held before no longer counts.
RESTARTS = ("edit", "regenerate")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def escape(text: Column) -> Column:
    """One more mark in every control string, with or without marks already in it."""
    return F.regexp_replace(text, f"([<\\[])({MARK}*)({REST})", f"$1{MARK}$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, f"([<\\[]){MARK}({MARK}*)({REST})", "$1$2$3")


def final_message(events: Column) -> Column:
    """(first, role, text) of one message from its events in order."""
    restart = F.array_max(F.transform(events, lambda e, i: F.when(e["kind"].isin(*RESTARTS), i)))
    return let(
        F.coalesce(restart, F.lit(0)),
        lambda at: F.struct(
            events[0]["sequence"].alias("first"),
            F.coalesce(F.get(F.filter(events, lambda e: e["role"].isNotNull()), F.lit(0))["role"], F.lit("")).alias("role"),
            F.array_join(F.transform(F.slice(events, at + 1, F.size(events)), lambda e: e["text"]), "").alias("text"),
        ),
    )


def final_messages(events: Column) -> Column:
    """A conversation's messages in order of their first events, from its events sorted by message and sequence."""
    begins = lambda i: (i == 0) | ~events[i]["message"].eqNullSafe(F.get(events, i - 1)["message"])
    starts = F.filter(F.sequence(F.lit(0), F.size(events) - 1), begins)
    message = lambda starts: lambda at, k: let(
        F.slice(events, at + 1, F.coalesce(F.get(starts, k + 1), F.size(events)) - at), final_message
    )
    return F.array_sort(let(starts, lambda s: F.transform(s, message(s))))


def reconstruct(events: DataFrame, key: str = "conversation") -> DataFrame:
    """(key, messages) with the final (first, role, text) of every message of every conversation.

    ``events`` has the key, ``sequence`` (of any type that sorts), ``message``,
    ``role``, ``kind`` and ``text``.  A message's text is that of its last edit
    or regeneration with all deltas after it.  Null texts are empty, a message
    without any role has an empty one, and null keys are one conversation.
    Repeated events count each.  A conversation ends up in one row, as its text
    must; its events are gathered where they are read before they are sent.
    """
    event = F.struct("message", "sequence", "kind", "role", "text")
    grouped = events.groupBy(key).agg(F.sort_array(F.collect_list(event)).alias("events"))
    return grouped.select(key, let(F.col("events"), final_messages).alias("messages"))


def render(conversations: DataFrame, trained: Sequence[str] = ("assistant",)) -> DataFrame:
    """``conversations`` with ``segments`` in place of ``messages``: (text, in_loss) pieces that make up the training text.

    Under the loss are exactly the texts of messages with a role in ``trained``.
    """
    piece = lambda text, in_loss: F.struct(text.alias("text"), F.lit(in_loss).alias("in_loss"))

    def pieces(message: Column) -> Column:
        head, text = F.concat(F.lit(START), escape(message["role"]), F.lit(MIDDLE)), escape(message["text"])
        whole = F.array(piece(F.concat(head, text, F.lit(END)), False))
        parts = F.array(piece(head, False), piece(text, True), piece(F.lit(END), False))
        return F.when(message["role"].isin(*trained), parts).otherwise(whole)

    return conversations.withColumn("segments", F.flatten(F.transform("messages", pieces))).drop("messages")


def training_text(segments: Column) -> Column:
    """The whole text that the pieces make up."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss, as it was before it was written in the template."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """(role, text) of every turn of a training text."""
    turns = F.filter(F.split(text, re.escape(END), -1), lambda t: t != "")

    def turn(written: Column) -> Column:
        parts = F.split(F.substring(written, len(START) + 1, 1 << 30), re.escape(MIDDLE), 2)
        return let(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))

    return F.transform(turns, turn)
