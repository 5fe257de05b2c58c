"""Training text from chat logs: event-sourced messages, rendered with a loss mask.

A log holds what happened to each message: streamed pieces, edits, new
generations.  Folding a message's events in order gives its final text; a
conversation is its messages in the order in which they began.  Everything runs
as DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``start role newline text end newline`` for each turn."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    #: Further strings that tokenizers treat as control tokens; none of these survives inside a text.
    controls: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    escape: str = "␛"  # stands before a letter in place of a control string
    trained_role: str = "assistant"

    def _codes(self) -> list[tuple[str, str]]:
        strings = [self.escape, self.start, self.end, *self.controls]
        return [(s, self.escape + chr(ord("a") + i)) for i, s in enumerate(dict.fromkeys(strings))]

    def escaped(self, text: Column) -> Column:
        """``text`` without any control string; `unescaped` restores it exactly."""
        for string, code in self._codes():
            text = F.replace(text, F.lit(string), F.lit(code))
        return text

    def unescaped(self, text: Column) -> Column:
        for string, code in reversed(self._codes()):
            text = F.replace(text, F.lit(code), F.lit(string))
        return text


def fold_messages(events: DataFrame) -> DataFrame:
    """(conv_id, place, message_id, role, text): final messages of ``events``.

    ``events`` has conv_id, seq, message_id, kind, role and text.  A ``delta``
    appends its text to the message; any other kind (``message``, ``edit``,
    ``regenerate``) starts the message's text anew with its own.  ``place`` is
    the seq of the message's first event, its role the first one named.  An
    event delivered twice counts once, an event without message_id is a message
    of its own, null text is empty.
    """
    key = F.coalesce(F.col("message_id").cast("string"), F.concat(F.lit("seq "), F.col("seq").cast("string")), F.lit(""))
    log = F.array_sort(F.collect_set(F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))))
    grouped = events.groupBy("conv_id", key.alias("message_id")).agg(log.alias("log"))
    fresh = F.array_position(F.reverse(F.transform("log", lambda e: ~e["kind"].eqNullSafe("delta"))), True)
    current = F.when(fresh > 0, F.slice("log", -fresh.cast("int"), fresh.cast("int"))).otherwise(F.col("log"))
    role = F.get(F.filter("log", lambda e: e["role"].isNotNull()), F.lit(0))["role"]
    return grouped.select("conv_id", F.get("log", F.lit(0))["seq"].alias("place"), "message_id",
                          F.coalesce(role, F.lit("")).alias("role"), F.array_join(current["text"], "").alias("text"))


def render_conversations(messages: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024) -> DataFrame:
    """(conv_id, segments) of ``messages`` as `fold_messages` returns them.

    The segments' texts, joined, are the formatted conversation; ``trained``
    marks those that the loss covers: the texts of the trained role, without
    the markers around them.  Long conversations are put together from parts.
    """
    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    role = F.replace(template.escaped(F.col("role")), F.lit("\n"), F.lit(template.escape + r"\n"))
    turn = F.array(segment(F.concat(F.lit(template.start), role, F.lit("\n")), F.lit(False)),
                   segment(template.escaped(F.col("text")), F.col("role") == template.trained_role),
                   segment(F.lit(template.end + "\n"), F.lit(False)))
    turns = messages.select("conv_id", F.floor(F.col("place") / part_turns).alias("part"), F.struct("place", "message_id", turn.alias("turn")).alias("turn"))
    parts = turns.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    parts = parts.select("conv_id", F.struct("part", F.flatten(F.col("turns.turn")).alias("segments")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return whole.select("conv_id", F.flatten(F.col("parts.segments")).alias("segments"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    pieces = F.split(formatted, r"\Q" + template.end + "\n" + r"\E")
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        role = F.substring(piece, F.lit(len(template.start) + 1), line - len(template.start) - 1)
        role = F.replace(role, F.lit(template.escape + r"\n"), F.lit("\n"))
        return F.struct(template.unescaped(role).alias("role"),
                        template.unescaped(F.substring(piece, line + 1, F.char_length(piece))).alias("text"))
    return F.transform(pieces, turn)


def conversation_digests(rendered: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Counts and digests of rendered conversations, all read back from their segments.

    ``turns_sha256`` covers role, newline, text, newline of each turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss.
    """
    read = rendered.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"),
                           template.unescaped(F.array_join(F.filter("segments", lambda s: s["trained"])["text"], "")).alias("loss"))
    read = read.withColumn("turns", read_turns(F.col("formatted"), template))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("bigint").alias("formatted_chars"))
