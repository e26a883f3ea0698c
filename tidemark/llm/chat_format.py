"""Chat transcripts as training text with a loss flag for each segment.

A ``Template`` declares how a turn is written, which role may follow which,
and on which roles a model is trained. The roles of a conversation drive a
finite-state machine whose state is the last role. Control strings inside
texts and roles are escaped reversibly, so nothing that a user writes can open
or close a turn.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written: ``open`` role ``close`` text ``end``; ``follows`` lists each role's possible successors."""

    open: str = "<|"
    close: str = "|>\n"
    end: str = "</turn>\n"
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")), ("system", ("user",)), ("user", ("assistant",)), ("assistant", ("user",)))
    trained: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self._controls():
            if not control or "\\" in control or control[0].isalpha() or control[0] in control[1:]:
                raise ValueError(f"a control string begins with a sign that it has once, and has no backslash: {control!r}")

    def _controls(self) -> tuple[str, ...]:
        return self.open.strip(), self.close.strip(), self.end.strip()

    def escape(self, text: Column) -> Column:
        """``text`` without control strings: backslash becomes ``\\a``, the control strings ``\\b``, ``\\c`` and ``\\d``."""
        text = F.replace(text, F.lit("\\"), F.lit("\\a"))
        for sign, control in zip("bcd", self._controls()):
            text = F.replace(text, F.lit(control), F.lit("\\" + sign))
        return text

    def unescape(self, text: Column) -> Column:
        """The text that ``escape`` was given."""
        for sign, control in zip("bcd", self._controls()):
            text = F.replace(text, F.lit("\\" + sign), F.lit(control))
        return F.replace(text, F.lit("\\a"), F.lit("\\"))


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: conv_id, in_order, segments (text, loss) whose texts joined are the formatted chat.

    ``turns`` needs conv_id, turn, role and text. Turns are ordered by number,
    those without one last, ties by role and text; repeated rows are turns of
    their own. A null text or role is an empty one. ``in_order`` says whether
    the machine accepts the roles; the text is written either way, so the
    caller decides what to do with the others. A conversation becomes one row,
    so it must fit in a task; rows without conv_id form one conversation.
    """
    row = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    allowed = F.array(*(F.struct(F.lit(a).alias("from"), F.lit(b).alias("to")) for a, after in template.follows for b in after))
    machine = F.aggregate(
        "turns", F.struct(F.lit("").alias("state"), F.lit(True).alias("ok")),
        lambda at, turn: F.struct(turn["role"].alias("state"), (at["ok"] & F.array_contains(
            allowed, F.struct(at["state"].alias("from"), turn["role"].alias("to")))).alias("ok")),
        lambda at: at["ok"])
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    written = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(template.open), template.escape(t["role"]), F.lit(template.close)), F.lit(False)),
        part(template.escape(t["text"]), t["role"].isin(*template.trained)),
        part(F.lit(template.end), F.lit(False)))))
    return chats.select("conv_id", machine.alias("in_order"), written.alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole formatted chat."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(template: Template = Template(), segments: str = "segments") -> Column:
    """All text under the loss flags, as its authors wrote it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def parsed_turns(text: Column, template: Template = Template()) -> Column:
    """The turns (role, text) of a formatted chat."""
    found = F.split(text, re.escape(template.end))
    close = F.lit(template.close)
    return F.transform(F.slice(found, 1, F.size(found) - 1), lambda t: F.struct(
        template.unescape(F.substr(F.substring_index(t, template.close, 1), F.lit(len(template.open) + 1))).alias("role"),
        template.unescape(F.substr(t, F.position(close, t) + len(template.close))).alias("text")))


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """What each formatted conversation gives back when it is read: turns, trained text and their digests."""
    chats = format_chats(turns, template).select("conv_id", "in_order", formatted_text().alias("formatted"),
                                                 trained_text(template).alias("trained"))
    read = chats.withColumn("turns", parsed_turns(F.col("formatted"), template))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"), "in_order")
