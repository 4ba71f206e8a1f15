"""Streaming sources: a message topic, text lines from a socket or folder, and agent-delivered files.

Operators downstream expect ``msg_partition, offset, ts, key, value`` for messages (as the
Kafka source gives them after ``kafka_messages``) or ``value`` (and ``ts``) for lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int = 16) -> DataFrame:
    """A folder (or file) of Parquet files read as a stream, ``max_files_per_trigger`` per batch.

    New files that appear later are picked up by later batches; the checkpoint remembers which
    files were consumed.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


def _as_glob(path: str) -> str:
    """A glob matching exactly ``path`` when it names a single file.

    A file stream treats a plain path as the folder that partitions hang from, which a
    single file cannot be; a glob pattern has no such base.
    """
    trimmed = path.rstrip("/")
    if not trimmed.endswith(".parquet") or any(ch in trimmed for ch in "*?[{"):
        return path
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def stream_lines(spark: SparkSession, fmt: str = "socket", options: Mapping[str, str] | None = None) -> DataFrame:
    """Text lines with their arrival time: ``value, ts``.

    ``fmt="socket"`` needs ``host`` and ``port`` options; ``fmt="text"`` reads new files of
    the folder given as ``path``.
    """
    opts = dict(options or {})
    if fmt == "socket":
        return (
            spark.readStream.format("socket").options(**opts).option("includeTimestamp", "true").load()
            .select("value", F.col("timestamp").alias("ts"))
        )
    path = opts.pop("path")
    return spark.readStream.options(**opts).text(path).select("value", F.current_timestamp().alias("ts"))


def stream_kafka(spark: SparkSession, brokers: str, topics: str | list[str], starting: str = "latest",
                 max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True) -> DataFrame:
    """Messages of a topic list as ``topic, msg_partition, offset, ts, key, value`` strings.

    ``starting`` is ``earliest``, ``latest`` or a JSON map of per-partition offsets. A rate of
    r records per partition per second over batches of s seconds and p partitions is
    ``max_offsets_per_trigger = r * s * p``. Skipping offsets that expired before they were read
    is opt-in (``fail_on_data_loss=False``). Needs the Kafka connector on the class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics if isinstance(topics, str) else ",".join(topics))
        .option("startingOffsets", starting)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return kafka_messages(reader.load())


def max_offsets_per_trigger(records_per_second: int, batch_seconds: int, partitions: int) -> int:
    """Offsets per trigger that cap intake at ``records_per_second`` for each topic partition."""
    return records_per_second * batch_seconds * partitions


def kafka_messages(raw: DataFrame) -> DataFrame:
    """Kafka source rows as ``topic, msg_partition, offset, ts, key, value`` with text bodies."""
    return raw.select(
        "topic", F.col("partition").alias("msg_partition"), "offset",
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def decode_body(body: Column | str, data_type: object = None) -> Column:
    """A delivered event body as UTF-8 text (bodies that are already text pass through)."""
    c = F.col(body) if isinstance(body, str) else body
    return F.decode(c, "UTF-8") if isinstance(data_type, BinaryType) else c


def stream_agent_events(spark: SparkSession, path: str, fmt: str = "binaryFile",
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of the files a log agent drops into ``path``, bodies decoded as UTF-8: ``value``.

    ``fmt="binaryFile"`` reads each delivered file as bytes and splits it into lines;
    ``fmt="text"`` lets Spark read the lines directly.
    """
    if fmt == "text":
        return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(path)
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(path)
    )
    text = F.decode(F.col("content"), "UTF-8")
    return files.select(F.explode(F.split(F.regexp_replace(text, "\r?\n$", ""), "\r?\n")).alias("value"))


def from_offsets(messages: DataFrame, starting: str | Mapping[int, int]) -> DataFrame:
    """Messages at or after per-partition starting offsets (``earliest`` keeps all).

    Partitions not named in the mapping are read from their start.
    """
    if starting == "earliest":
        return messages
    if isinstance(starting, str):
        raise ValueError("a table stream starts at 'earliest' or at a partition-to-offset mapping")
    cond = F.lit(True)
    for partition, offset in starting.items():
        cond = cond & ~((F.col("msg_partition") == partition) & (F.col("offset") < offset))
    return messages.where(cond)
