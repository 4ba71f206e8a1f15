"""Positional, delimiter-separated log layouts and their validating parser.

A line is valid when it has at least as many fields as the layout (extra fields are ignored)
and every typed field holds a number of the right width. Valid lines become typed rows;
invalid lines are set aside with their raw text so that a job can quarantine them instead of
failing, or be made to fail with ``on_error="fail"``.
"""

from __future__ import annotations

import re

from collections.abc import Callable
from dataclasses import dataclass, field as dc_field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.functions.fields import field, is_eight_digits, is_int32, is_int64, split_fields
from logstats.functions.patterns import integer_pattern

_TYPE_CHECKS = {"int": is_int32, "bigint": is_int64}
_TYPE_PATTERNS = {"int": integer_pattern(32), "bigint": integer_pattern(64)}


@dataclass(frozen=True)
class Layout:
    """Field names and types of a delimited log, in position order."""

    name: str
    sep: str
    fields: tuple[tuple[str, str], ...]
    extra_checks: tuple[tuple[str, Callable[[Column], Column]], ...] = dc_field(default=())
    #: Regular expressions a field must match in full, by name (in addition to its type).
    field_patterns: tuple[tuple[str, str], ...] = dc_field(default=())

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]


LAUNCH = Layout(
    "launch",
    "\x01",
    (
        ("mac", "string"), ("version", "string"), ("sp", "string"),
        ("region", "string"), ("area", "string"), ("date", "string"),
    ),
    extra_checks=(("date", is_eight_digits),),
    field_patterns=(("date", "[0-9]{8}"),),
)

PLAY = Layout(
    "play",
    "\x01",
    (
        ("mac", "string"), ("version", "string"), ("typecode", "string"), ("sp", "string"),
        ("region", "string"), ("area", "string"), ("mediaId", "int"), ("mediaName", "string"),
        ("columnId", "int"), ("columnName", "string"), ("contentId", "int"),
        ("contentName", "string"), ("showTimeLength", "bigint"), ("endPlayTime", "string"),
        ("startPlayTime", "string"), ("playTimeLength", "bigint"), ("playType", "int"),
        ("chargeType", "int"), ("month", "string"),
    ),
)

PLAY_LEGACY = Layout(
    "play_legacy",
    "\x01",
    (
        ("mac", "string"), ("version", "string"), ("typecode", "string"), ("sp", "string"),
        ("region", "string"), ("area", "string"), ("mediaName", "string"),
        ("columnName", "string"), ("contentName", "string"), ("contentId", "int"),
        ("definition", "string"), ("mediaId", "int"), ("columnId", "int"),
        ("showTimeLength", "bigint"), ("endPlayTime", "string"), ("startPlayTime", "string"),
        ("playType", "int"), ("playTimeLength", "bigint"), ("chargeType", "int"),
    ),
)


def line_pattern(layout: Layout) -> str:
    """One regular expression that a valid line matches in full.

    It checks the field count and every typed field at once, so validating a line costs one
    pass over its text instead of one split per field.
    """
    sep = re.escape(layout.sep)
    other = f"[^{sep}]*"
    explicit = dict(layout.field_patterns)
    parts = []
    for name, type_name in layout.fields:
        parts.append(f"(?:{explicit.get(name) or _TYPE_PATTERNS.get(type_name) or other})")
    return "(?s)^" + sep.join(parts) + rf"(?:{sep}.*)?\z"


class Parsed(NamedTuple):
    """Typed rows of the valid lines and the raw ``file, value, reason`` of the others."""

    rows: DataFrame
    rejected: DataFrame


def _validity(fields: Column, layout: Layout) -> Column:
    """NULL for a valid line, else the first reason it is not."""
    reason = F.when(F.size(fields) < len(layout.fields), F.lit("too few fields"))
    for pos, (name, type_name) in enumerate(layout.fields, start=1):
        check = _TYPE_CHECKS.get(type_name)
        if check is not None:
            reason = reason.when(~check(field(fields, pos)), F.lit(f"{name} is not {type_name}"))
    for name, check in layout.extra_checks:
        pos = layout.names.index(name) + 1
        reason = reason.when(~check(field(fields, pos)), F.lit(f"bad {name}"))
    return reason


def _typed(fields: Column, layout: Layout, valid: Column | None = None) -> list[Column]:
    """The layout's fields with their types; with ``valid``, null for other lines."""
    values = [field(fields, pos) if t == "string" else field(fields, pos).cast(t) for pos, (_, t) in enumerate(layout.fields, start=1)]
    return [(v if valid is None else F.when(valid, v)).alias(n) for v, n in zip(values, layout.names)]


def tag_delimited(lines: DataFrame, layout: Layout, value: str = "value", keep: tuple[str, ...] = ("file",)) -> DataFrame:
    """Valid and invalid lines in one table, so that both can be stored in one pass.

    Valid lines have their typed fields, the others their raw ``value`` and the ``reason``; the other columns are null.
    """
    text = F.col(value)
    valid = F.coalesce(text.rlike(line_pattern(layout)), F.lit(False))
    fields = split_fields(text, layout.sep)
    return lines.select(
        *[c for c in keep if c in lines.columns], *_typed(fields, layout, valid),
        F.when(~valid, text).alias("value"), F.when(~valid, _validity(fields, layout)).alias("reason"))


def parse_delimited(
    lines: DataFrame,
    layout: Layout,
    value: str = "value",
    keep: tuple[str, ...] = ("file",),
    on_error: str = "quarantine",
) -> Parsed:
    """Parse ``lines`` (one row per text line) with ``layout``.

    ``keep`` names input columns carried into both outputs when present (the source file by
    default). ``on_error`` is ``"quarantine"`` (invalid lines go to ``rejected``), ``"drop"``
    (the same, for callers that ignore ``rejected``) or ``"fail"`` (the first invalid line
    stops the job with its reason).
    """
    carried = [c for c in keep if c in lines.columns]
    text = F.col(value)
    valid = F.coalesce(text.rlike(line_pattern(layout)), F.lit(False))
    fields = split_fields(text, layout.sep)
    typed = _typed(fields, layout)
    if on_error == "fail":
        guard = F.when(
            ~valid, F.raise_error(F.concat(F.lit(f"malformed {layout.name} line: "), text))
        ).otherwise(F.lit(True))
        rows = lines.where(guard).select(*carried, *typed)
    elif on_error in ("quarantine", "drop"):
        rows = lines.where(valid).select(*carried, *typed)
    else:
        raise ValueError(f"on_error must be 'quarantine', 'drop' or 'fail', not {on_error!r}")
    rejected = lines.where(~valid).select(
        *carried, text.alias("value"), _validity(fields, layout).alias("reason")
    )
    return Parsed(rows, rejected)
