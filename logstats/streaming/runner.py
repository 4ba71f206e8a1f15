"""Running streaming queries to a restartable, exactly-once Parquet output.

Each micro-batch is appended to the output folder with its ``batch_id``. If a batch runs
again after a failure (its rows were committed but the checkpoint was not), it writes the
same rows again under the same ``batch_id``; readers drop such repeats, so every batch counts
once. The checkpoint folder keeps source positions and aggregation state, so a stopped query
continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logstats.config import run_folder


def stream_folders(spark: SparkSession, job: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders; a fresh pair under the output root when neither is given.

    One without the other cannot continue a stopped query: its totals would be wrong.
    """
    if bool(output) != bool(checkpoint):
        raise ValueError("give both output and checkpoint, or neither")
    if output and checkpoint:
        return output, checkpoint
    base = run_folder(spark, job)
    return f"{base}/output", f"{base}/checkpoint"


def append_batches(output: str, per_batch: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch (optionally transformed) with its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = per_batch(batch) if per_batch is not None else batch
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)

    return write


def start(df: DataFrame, output: str, checkpoint: str, mode: str = "update",
          per_batch: Callable[[DataFrame], DataFrame] | None = None,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` writing every batch to ``output``.

    With ``processing_time`` (for example ``"5 seconds"``) the query runs continuously on that
    interval; without it, it processes what is available now and stops.
    """
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_batches(output, per_batch))
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_available(df: DataFrame, output: str, checkpoint: str, mode: str = "update",
                  per_batch: Callable[[DataFrame], DataFrame] | None = None, every: str | None = None) -> None:
    """Process everything available now, then return; with ``every`` (such as ``"1 second"``), go on at that interval until the query is stopped."""
    query = start(df, output, checkpoint, mode, per_batch, every)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_output(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All emitted rows, each batch once (``schema`` must include ``batch_id bigint``)."""
    return spark.read.schema(schema).parquet(output).dropDuplicates()


def stored_totals(spark: SparkSession, checkpoint: str, value: str = "count") -> DataFrame:
    """The groups of a stopped query with one running total, as its state holds them after the last batch.

    This reads one row for each group, however many batches have emitted it. The total is named ``value``.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", F.col("value")[state.schema["value"].dataType.names[0]].alias(value))


def summed_per_key(emitted: DataFrame, keys: list[str], value: str = "count") -> DataFrame:
    """For per-batch partial counts: the total of ``value`` per key over all batches."""
    return emitted.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def emit(df: DataFrame, sink: str | Callable[[DataFrame, int], None], checkpoint: str,
         interval: str | None = "5 seconds", mode: str = "update") -> StreamingQuery:
    """Emit each batch's results to the console or to a ``(batch, batch_id)`` function.

    With ``interval`` the query runs on that processing-time schedule; with ``None`` it
    processes what is available now and stops.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.format("console").option("truncate", "false") if sink == "console" else writer.foreachBatch(sink)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()
