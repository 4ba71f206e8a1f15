"""Tokenising text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstats.functions.fields import ColumnOrName, _col


def tokens(line: ColumnOrName) -> Column:
    """Split on the single space character the way Java's ``String.split(" ")`` does.

    Leading and inner empty tokens are kept and trailing ones dropped, so ``"a  b  "`` gives
    ``[a, "", b]``, the empty line gives ``[""]`` and a line of spaces gives ``[]``.
    Tabs and other white space stay inside tokens.
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.lit(None))
        .when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
