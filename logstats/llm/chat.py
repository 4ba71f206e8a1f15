"""Renders conversations with a declarative chat template and marks which parts a model is trained on.

A finite-state machine over the roles checks the order of turns. Every turn becomes segments of text with a loss flag:
its header, its content and its end. Control strings inside contents are escaped reversibly, so a rendered conversation
can be read back. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn, the roles whose content is trained on, and which role may follow which.

    Marks that begin with ``<|`` cannot occur in escaped contents. The key ``""`` of ``follows`` stands for the start.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """Break up every ``<|`` with a backslash; texts that hold broken ones already get one more."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row for each conversation: ``(conv, n_turns, valid, segments, formatted)``.

    ``segments`` are structs of ``text`` and ``loss`` and make up ``formatted`` when joined. ``valid`` tells whether the
    turns follow the template's order; other conversations are formatted all the same. Turns are in ascending order, those
    without a number first, ties by role and text; repeated rows stay. Null roles and texts count as empty.
    A conversation is held whole in one row, as a model reads it.
    """
    rows = turns.select(
        turns[conv_col].alias("conv"),
        F.struct(
            turns[turn_col].alias("turn"), F.coalesce(turns[role_col].cast("string"), F.lit("")).alias("role"),
            F.coalesce(turns[text_col].cast("string"), F.lit("")).alias("text"),
        ).alias("row"),
    )
    grouped = rows.groupBy("conv").agg(F.array_sort(F.collect_list("row")).alias("rows"))

    def step(state: Column, row: Column) -> Column:
        allowed = F.lit(False)
        for before, after in template.follows.items():
            allowed = allowed | ((state == before) & row.role.isin(*after))
        return F.when(allowed, row.role)  # null: out of order, for good

    def segments(row: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(template.start), F.url_encode(row.role), F.lit(template.after_role)), F.lit(False)),
            part(escape(row.text), row.role.isin(*template.trained)),
            part(F.lit(template.end), F.lit(False)),
        )

    return grouped.select(
        F.col("conv").alias(conv_col), F.size("rows").cast("bigint").alias("n_turns"),
        F.aggregate("rows", F.lit(""), step).isNotNull().alias("valid"),
        F.flatten(F.transform("rows", segments)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The array of ``(role, text)`` that a rendered conversation was made from."""
    parts = F.split(formatted, template.end.replace("|", r"\|"))
    turns = F.slice(parts, 1, F.size(parts) - 1)  # nothing follows the last end mark

    def read(turn: Column) -> Column:
        body = F.substring(turn, len(template.start) + 1, 2**31 - 1)
        role = F.substring_index(body, template.after_role, 1)
        text = F.substr(body, F.length(role) + len(template.after_role) + 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")
