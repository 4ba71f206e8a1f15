"""Streaming word counts: per batch, running, tumbling and sliding windows, window shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.functions.text import tokens


def stream_words(messages: DataFrame, field: str = "value", time: str | None = "ts") -> DataFrame:
    """One row per single-space token of each non-null message ``field``: ``word`` (and ``ts``)."""
    keep = [F.col(time).alias("ts")] if time else []
    return messages.where(F.col(field).isNotNull()).select(
        *keep, F.explode(tokens(F.col(field).cast("string"))).alias("word")
    )


def running_word_count(words: DataFrame) -> DataFrame:
    """``word, count`` totals kept in the state store; in update mode each batch emits the
    words whose totals changed. State grows with the vocabulary and never expires."""
    return words.groupBy("word").agg(F.count("*").alias("count"))


def window_column(time: str, size: str, slide: str | None = None, start: str | None = None):
    return F.window(F.col(time), size, slide or size, start or "0 seconds")


def windowed_word_count(words: DataFrame, size: str = "15 seconds", slide: str | None = "10 seconds",
                        start: str | None = "5 seconds", watermark: str | None = None) -> DataFrame:
    """``window_start, window_end, word, count`` over event-time windows of ``ts``.

    Windows start at multiples of ``slide`` plus ``start`` since the epoch. With
    ``watermark``, state of windows older than the watermark is dropped (and rows that late are
    ignored); without it every row counts, and state grows with time.
    """
    rows = words
    if watermark:
        # Watermarks need a zoned timestamp; local times are read in the session zone.
        rows = rows.withColumn("ts", F.col("ts").cast("timestamp")).withWatermark("ts", watermark)
    counts = rows.groupBy(window_column("ts", size, slide, start).alias("w"), "word").agg(
        F.count("*").alias("count")
    )
    return counts.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "word", "count",
    )


def window_word_share(counts: DataFrame) -> DataFrame:
    """``window_start, word, count, share``: each word's share of its window's total.

    Window totals are aggregated separately and joined back, so no window's words have to
    meet in one task.
    """
    totals = counts.groupBy("window_start").agg(F.sum("count").alias("_total"))
    return counts.join(totals, "window_start").select(
        "window_start", "word", "count", (F.col("count") / F.col("_total")).alias("share")
    )
