"""General relational helpers: filters and top-n."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (a literal or a column expression)."""
    return df.where(F.col(column) == (value if isinstance(value, Column) else F.lit(value)))


def top_n(df: DataFrame, predicate: Column, order: list[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows satisfying ``predicate`` in ``order`` (each task keeps only ``n``)."""
    return df.where(predicate).orderBy(*order).limit(n)
