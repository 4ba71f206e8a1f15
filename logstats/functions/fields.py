"""Positional fields of delimited log lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: ColumnOrName, sep: str) -> Column:
    """All fields of ``line`` split on the literal separator ``sep``; empty trailing fields are kept."""
    return F.split(_col(line), re.escape(sep), -1)


def field(fields: ColumnOrName, position: int) -> Column:
    """Field at 1-based ``position``; NULL when the line is shorter."""
    return F.get(_col(fields), position - 1)


def is_eight_digits(c: ColumnOrName) -> Column:
    return F.coalesce(_col(c).rlike(r"^[0-9]{8}\z"), F.lit(False))


def _is_integer(c: Column, type_name: str) -> Column:
    text_ok = c.rlike(r"^-?[0-9]+\z")
    return F.coalesce(text_ok & c.try_cast(type_name).isNotNull(), F.lit(False))


def is_int32(c: ColumnOrName) -> Column:
    """True when ``c`` is an optional minus sign and ASCII digits that fit in 32 bits."""
    return _is_integer(_col(c), "int")


def is_int64(c: ColumnOrName) -> Column:
    """True when ``c`` is an optional minus sign and ASCII digits that fit in 64 bits."""
    return _is_integer(_col(c), "bigint")
