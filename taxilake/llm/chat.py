"""Chats as training text with a loss mask, from a declarative template.

A finite-state machine over the roles says whether a conversation's turn order is valid. The
template emits each turn as segments, each flagged as trained on or not. Everything is built
from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``open role middle text close``.

    The three marks must differ, none may lie within or overlap another, and each needs two
    characters or more without a backslash. ``learned`` are the roles whose text is trained
    on. ``moves`` are the state machine's arrows: the roles that may follow a role, from
    ``start``; a conversation is valid if every step is an arrow and its last role is in ``ends``.
    """

    open: str = "[INST]"
    middle: str = "[/INST]"
    close: str = "</s>"
    learned: tuple[str, ...] = ("assistant",)
    moves: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    ends: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        """Double each backslash, then break each mark with a single one."""
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for mark in (self.open, self.middle, self.close):
            text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")

    def segments(self, turn: Column) -> Column:
        part = lambda text, learn: F.struct(text.alias("text"), learn.alias("loss"))
        no = F.lit(False)
        return F.array(
            part(F.lit(self.open), no),
            part(self.escape(turn["role"]), no),
            part(F.lit(self.middle), no),
            part(self.escape(turn["text"]), turn["role"].isin(*self.learned)),
            part(F.lit(self.close), no),
        )

    def is_valid(self, roles: Column) -> Column:
        """Run the state machine over an array of roles; ``""`` is the state after a wrong move."""
        def step(state: Column, role: Column) -> Column:
            allowed = F.lit(False)
            for source, targets in self.moves.items():
                allowed = allowed | ((state == source) & role.isin(*targets))
            return F.when(allowed, role).otherwise("")

        return F.aggregate(roles, F.lit("start"), step).isin(*self.ends)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss), their joined text ``formatted``, and ``valid``.

    Turns are ordered by ``turn``, then role and text where turns repeat (nulls first); every
    row is kept. A null role or text counts as empty; rows with a null ``conv_id`` form one
    conversation. Conversations in an order the template does not allow are formatted too,
    with ``valid`` false. A conversation is one training text and must fit one row. Other
    columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    segments = F.flatten(F.transform("turns", template.segments))
    return chats.select(
        "conv_id",
        template.is_valid(F.transform("turns", lambda t: t["role"])).alias("valid"),
        segments.alias("segments"),
    ).withColumn("formatted", F.concat_ws("", F.transform("segments", lambda s: s["text"])))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    written = F.slice(F.split(formatted, rf"\Q{template.close}\E"), 1, F.size(F.split(formatted, rf"\Q{template.close}\E")) - 1)

    def turn(text: Column) -> Column:
        middle = F.instr(text, template.middle)
        return F.struct(
            template.unescape(F.substring(text, F.lit(len(template.open) + 1), middle - len(template.open) - 1)).alias("role"),
            template.unescape(F.substring(text, middle + len(template.middle), F.length(text))).alias("text"),
        )

    return F.transform(written, turn)


def chat_digests(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Counts and digests of what formatted chats hold, read back from their text and loss mask."""
    loss = F.concat_ws("", F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])))
    lines = F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        chats.withColumn("back", read_turns(F.col("formatted"), template))
        .withColumn("learned", loss)
        .select(
            "conv_id",
            F.size("back").cast("long").alias("n_turns"),
            F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "valid",
        )
    )
