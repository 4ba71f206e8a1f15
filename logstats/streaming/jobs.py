"""Streaming jobs over the message topic and the web log, each run to completion.

Each job reads its table as a stream (at most 16 files per batch by default), runs until everything
available is processed and returns its final result, read back from the job's output folder.
Given the same ``output`` and ``checkpoint`` folders, a later call continues where the last one
stopped: new input is consumed once and totals carry on.

Every job also accepts ``messages`` (or ``lines`` for the web log): a streaming DataFrame from
another source, such as ``stream_kafka(...)`` with its per-trigger offset cap, used instead of
the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logstats.functions.time import hour_of
from logstats.functions.net import url_host
from logstats.functions.fields import field, split_fields
from logstats.sources.delimited import PLAY, parse_delimited
from logstats.sources.registry import normalize_registry
from logstats.sources.tables import read_table
from logstats.streaming import runner as R
from logstats.streaming import words as W
from logstats.streaming.backlog import limited_stream
from logstats.streaming.sources import decode_body, from_offsets, stream_table

WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, word string, count bigint, batch_id bigint"


def _topic(spark: SparkSession, root: str, topic: str, max_files: int,
           messages: DataFrame | None = None) -> DataFrame:
    stream = messages if messages is not None else stream_table(
        spark, f"{root.rstrip('/')}/topic_messages.parquet", max_files
    )
    return stream.where(F.col("topic") == topic)


def stream_running_word_count(spark: SparkSession, root: str, output: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int = 16,
                              messages: DataFrame | None = None) -> DataFrame:
    """Running total per word over the ``words`` topic, kept in checkpointed state.

    Every batch emits the updated totals; the result is read from the state.
    """
    out, ckpt = R.stream_folders(spark, "stream_running_word_count", output, checkpoint)
    words = W.stream_words(_topic(spark, root, "words", max_files_per_trigger, messages), time=None)
    counts = W.running_word_count(words)
    R.run_available(counts, out, ckpt, mode="update")
    return R.stored_totals(spark, ckpt)


def stream_message_word_count(spark: SparkSession, root: str, topic: str = "words", field: str = "value",
                              starting: str | Mapping[int, int] = "earliest", output: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int = 16,
                              messages: DataFrame | None = None) -> DataFrame:
    """Word counts over the key or value of a topic's messages from chosen starting offsets.

    Intake is limited per trigger (files here; ``maxOffsetsPerTrigger`` with the Kafka source).
    """
    out, ckpt = R.stream_folders(spark, "stream_message_word_count", output, checkpoint)
    chosen = from_offsets(_topic(spark, root, topic, max_files_per_trigger, messages), starting)
    counts = W.running_word_count(W.stream_words(chosen, field=field, time=None))
    R.run_available(counts, out, ckpt, mode="update")
    return R.stored_totals(spark, ckpt)


def _window_partials(spark: SparkSession, root: str, job: str, size: str, slide: str, start: str,
                     output: str | None, checkpoint: str | None, max_files: int,
                     messages: DataFrame | None = None) -> DataFrame:
    """Per-batch window counts, summed over batches.

    Each batch counts its own messages per window and word and appends them; the result adds
    the batches up. No state is kept between batches, so late messages still count and
    memory does not grow with time.
    """
    out, ckpt = R.stream_folders(spark, job, output, checkpoint)
    words = W.stream_words(_topic(spark, root, "words", max_files, messages))

    def per_batch(batch: DataFrame) -> DataFrame:
        return W.windowed_word_count(batch, size, slide, start)

    R.run_available(words, out, ckpt, mode="append", per_batch=per_batch)
    emitted = R.read_output(spark, out, WINDOW_SCHEMA)
    return R.summed_per_key(emitted, ["window_start", "window_end", "word"])


def stream_batch_word_count(spark: SparkSession, root: str, output: str | None = None,
                            checkpoint: str | None = None, max_files_per_trigger: int = 16,
                            messages: DataFrame | None = None) -> DataFrame:
    """Word counts per five-second window of message time; each batch's counts are emitted."""
    return _window_partials(spark, root, "stream_batch_word_count", "5 seconds", "5 seconds", "0 seconds",
                            output, checkpoint, max_files_per_trigger, messages)


def stream_sliding_word_count(spark: SparkSession, root: str, output: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int = 16,
                              messages: DataFrame | None = None) -> DataFrame:
    """Word counts over fifteen-second windows every ten seconds (starting at 10k + 5 s)."""
    return _window_partials(spark, root, "stream_sliding_word_count", "15 seconds", "10 seconds", "5 seconds",
                            output, checkpoint, max_files_per_trigger, messages)


def stream_window_word_share(spark: SparkSession, root: str, output: str | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int = 16,
                             messages: DataFrame | None = None) -> DataFrame:
    """Each word's share of all words in its sliding window."""
    counts = stream_sliding_word_count(spark, root, output, checkpoint, max_files_per_trigger, messages)
    return W.window_word_share(counts)


def _limited_plays(spark: SparkSession, root: str, checkpoint: str, max_files: int, records: int, every: str | None,
                   messages: DataFrame | None) -> tuple[DataFrame, StreamingQuery | None]:
    """The ``plays`` topic, with at most ``records`` messages of each partition in a batch, and the query to stop in the end.

    A stream given as ``messages`` keeps its own limit.
    """
    plays = _topic(spark, root, "plays", max_files, messages)
    return (plays, None) if messages is not None else limited_stream(plays, checkpoint, records, every)


def stream_play_messages(spark: SparkSession, root: str, output: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int = 16,
                         messages: DataFrame | None = None, records_per_partition: int = 10_000, every: str | None = None) -> DataFrame:
    """Every ``plays`` message exactly once, as consumed batch by batch: partition, offset, key, value.

    A batch takes at most ``records_per_partition`` messages of each partition. With ``every`` the job runs one batch at that interval until its
    queries are stopped, so ``every="1 second"`` makes this a limit for each second.
    """
    out, ckpt = R.stream_folders(spark, "stream_play_messages", output, checkpoint)
    plays, feeding = _limited_plays(spark, root, ckpt, max_files_per_trigger, records_per_partition, every, messages)
    R.run_available(plays.select("msg_partition", "offset", "key", "value"), out, ckpt, mode="append", every=every)
    if feeding:
        feeding.stop()
    emitted = spark.read.schema(
        "msg_partition int, offset bigint, key string, value string, batch_id bigint"
    ).parquet(out)
    return emitted.dropDuplicates(["msg_partition", "offset"]).drop("batch_id")


def stream_hotel_viewing(spark: SparkSession, root: str, output: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int = 16,
                         messages: DataFrame | None = None, registry: DataFrame | None = None,
                         records_per_partition: int = 10_000, every: str | None = None) -> DataFrame:
    """``window_start, customerId, plays, boxes``: plays and watching boxes per hotel and ten minutes, for an operations screen.

    The state keeps the plays of every box and window, so messages count however late they are, and boxes are exact. A box counts for
    each hotel that lists it, and for a null hotel if none does. ``records_per_partition`` and ``every`` work as in ``stream_play_messages``.
    """
    out, ckpt = R.stream_folders(spark, "stream_hotel_viewing", output, checkpoint)
    lines, feeding = _limited_plays(spark, root, ckpt, max_files_per_trigger, records_per_partition, every, messages)
    plays = parse_delimited(lines, PLAY, keep=("ts",)).rows
    starts = plays.select(F.window("ts", "10 minutes")["start"].cast("timestamp_ntz").alias("window_start"), "mac")
    R.run_available(starts.groupBy("window_start", "mac").agg(F.count("*").alias("plays")), out, ckpt, mode="update", every=every)
    if feeding:
        feeding.stop()
    registry = read_table(spark, root, "hotel_devices") if registry is None else registry
    listed = normalize_registry(registry).where("mac is not null").select("customerId", "mac").distinct()
    return R.stored_totals(spark, ckpt, "plays").join(listed, "mac", "left").groupBy("window_start", "customerId").agg(
        F.sum("plays").cast("bigint").alias("plays"), F.count("*").alias("boxes"))


def stream_play_hourly_counts(spark: SparkSession, root: str, output: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int = 16,
                              messages: DataFrame | None = None) -> DataFrame:
    """Running plays per title and report hour from the ``plays`` topic (malformed lines skipped)."""
    out, ckpt = R.stream_folders(spark, "stream_play_hourly_counts", output, checkpoint)
    plays = parse_delimited(_topic(spark, root, "plays", max_files_per_trigger, messages), PLAY, keep=()).rows
    hours = plays.select("mediaId", "mediaName", hour_of("month", "month").alias("hour"))
    R.run_available(hours.groupBy("mediaId", "mediaName", "hour").agg(F.count("*").alias("count")), out, ckpt, mode="update")
    return R.stored_totals(spark, ckpt)


def stream_url_hits(spark: SparkSession, root: str, output: str | None = None,
                    checkpoint: str | None = None, max_files_per_trigger: int = 16,
                    lines: DataFrame | None = None) -> DataFrame:
    """Running hits per URL from access lines as they are delivered; hosts parsed at the end."""
    out, ckpt = R.stream_folders(spark, "stream_url_hits", output, checkpoint)
    if lines is None:
        lines = stream_table(spark, f"{root.rstrip('/')}/web_hits.parquet", max_files_per_trigger)
    text = decode_body("value", lines.schema["value"].dataType)
    urls = lines.select(field(split_fields(text, "\t"), 2).alias("url")).where(F.col("url").isNotNull())
    counts = urls.groupBy("url").agg(F.count("*").alias("hits"))
    R.run_available(counts, out, ckpt, mode="update")
    return R.stored_totals(spark, ckpt, "hits").select("url", url_host("url").alias("host"), "hits")
