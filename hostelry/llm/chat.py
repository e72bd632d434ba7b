"""Chat transcripts rebuilt from an event log and rendered for training.

A conversation's log holds ``message``, ``delta``, ``edit`` and ``regenerate``
events.  A message, an edit and a regeneration set a message's text anew, a
delta adds to it.  Folding works per message, so a long conversation is spread
over many tasks; only digests of whole conversations read them in order.

The template puts every message between a header line and an end mark.  Inside
texts a backslash is doubled and each control string is broken up by one, so
nothing a user writes can pass for a turn, and the text can be read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ANEW = ("message", "edit", "regenerate")
TRAINED_ROLE = "assistant"
HEADER, HEADER_END, END = "### ", ":\n", "\n</turn>\n"
RENDERED = r"(?s)^### (.*?):\n(.*)\n</turn>\n$"


def escape(text: Column) -> Column:
    """The text without ``##`` and ``</``, the beginnings of the control strings."""
    for control, broken in (("\\", "\\\\"), ("##", "#\\#"), ("</", "<\\/"), (":\n", ":\\\n")):
        text = F.replace(text, F.lit(control), F.lit(broken))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)``: each message as its events leave it.

    ``events`` needs conv_id, seq, message, kind, role and text; other columns
    are ignored.  ``position`` is the ``seq`` of the message's first event.
    An event without a role leaves the message's role as it was, and an event
    sent twice counts once.  Null texts and roles are empty; deltas before any
    text start from nothing.
    """
    own = Window.partitionBy("conv_id", "message")
    latest = F.max(F.when(F.col("kind").isin(*ANEW), F.col("seq"))).over(own)
    role = F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).over(own)["role"]
    live = (events.select("conv_id", "message", "seq", "kind", F.coalesce(role, F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("from", latest).withColumn("position", F.min("seq").over(own))
            .where("from is null or seq >= from"))
    parts = F.sort_array(F.collect_set(F.struct("seq", "text")))
    return live.groupBy("conv_id", "message", "position").agg(
        F.min_by("role", "seq").alias("role"), F.array_join(F.transform(parts, lambda x: x.text), "").alias("text")
    ).select("conv_id", "position", "role", "text")


def render(messages: DataFrame) -> DataFrame:
    """Add ``formatted`` and the loss span inside it, ``loss_from`` and ``loss_to`` (code points).

    A conversation's transcript is its ``formatted`` strings in order of
    ``position``.  Only the assistant's texts are under the loss mask.
    """
    head = F.concat(F.lit(HEADER), escape(F.col("role")), F.lit(HEADER_END))
    trained = F.col("role") == TRAINED_ROLE
    return (messages.withColumn("formatted", F.concat(head, escape(F.col("text")), F.lit(END)))
            .withColumn("loss_from", F.when(trained, F.length(head)))
            .withColumn("loss_to", F.when(trained, F.length("formatted") - len(END))))


def format_conversations(events: DataFrame) -> DataFrame:
    """The rendered messages of every conversation in an event log."""
    return render(final_messages(events))


def transcript_digests(rendered: DataFrame) -> DataFrame:
    """What a reader gets back from the transcripts, one row per conversation.

    n_turns, turns_sha256 (role and text, each with a line end), loss_chars and
    loss_sha256 (the texts under the loss mask) and formatted_chars, all read
    from ``formatted`` and the loss spans.  Each conversation is hashed as it
    streams by in order, so memory does not grow with its length.
    """
    masked = F.when(F.col("loss_from").isNotNull(), unescape(F.substr(
        "formatted", F.col("loss_from") + 1, F.col("loss_to") - F.col("loss_from"))))
    read = rendered.select(
        "conv_id", "position",
        F.concat(unescape(F.regexp_extract("formatted", RENDERED, 1)), F.lit("\n"),
                 unescape(F.regexp_extract("formatted", RENDERED, 2)), F.lit("\n")).alias("turn"),
        masked.alias("loss"), F.length("formatted").alias("chars"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: _Digest | None = None
        for batch in batches:
            done = []
            for conv_id, turn, loss, chars in zip(batch["conv_id"], batch["turn"], batch["loss"], batch["chars"]):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(turn, loss, chars)
            if done:
                yield pd.DataFrame(done, columns=_Digest.COLUMNS)
        if current:
            yield pd.DataFrame([current.row()], columns=_Digest.COLUMNS)

    kind = rendered.schema["conv_id"].dataType.simpleString()
    return read.repartition("conv_id").sortWithinPartitions("conv_id", "position").drop("position").mapInPandas(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


class _Digest:
    COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, turn: str, loss: str | None, chars: int) -> None:
        self.turns.update(turn.encode("utf-8", "surrogatepass"))
        self.n_turns += 1
        self.formatted_chars += chars
        if loss is not None:
            self.loss.update(loss.encode("utf-8", "surrogatepass"))
            self.loss_chars += len(loss)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars)
