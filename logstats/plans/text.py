"""Batch word jobs over the ``words`` topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.config import materialize, run_folder
from logstats.operators.words import tokenize, word_count, word_line
from logstats.sinks.files import write_text
from logstats.sources.tables import read_table


def topic_lines(spark: SparkSession, root: str, topic: str = "words") -> DataFrame:
    """Messages of one topic, as stored: ``msg_partition, offset, ts, key, value``."""
    return read_table(spark, root, "topic_messages").where(F.col("topic") == topic)


def word_count_batch(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Word counts of all ``words`` messages (single-space tokens), also saved as ``(word,count)`` lines."""
    counts = materialize(word_count(topic_lines(spark, root)))
    write_text(counts.select(word_line(F.col("word"), F.col("count")).alias("value")),
               target or run_folder(spark, "word_count"))
    return counts


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of each ``words`` message, with its 0-based position."""
    return tokenize(topic_lines(spark, root), keep=("msg_partition", "offset"))
