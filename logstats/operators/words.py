"""Word counts over text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.functions.text import tokens


def tokenize(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per single-space token of each non-null line: ``[keep…], pos, word``."""
    return lines.where(F.col(text).isNotNull()).select(
        *keep, F.posexplode(tokens(F.col(text))).alias("pos", "word")
    )


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """``word, count`` over all lines (counts are combined map-side before the shuffle)."""
    return value_counts(tokenize(lines, text), "word")


def value_counts(words: DataFrame, column: str = "word") -> DataFrame:
    """``<column>, count`` of a column that is already tokenised."""
    return words.groupBy(column).agg(F.count("*").alias("count"))


def word_line(word: Column, count: Column) -> Column:
    """``(word,count)`` text line."""
    return F.concat(F.lit("("), word, F.lit(","), count.cast("string"), F.lit(")"))
