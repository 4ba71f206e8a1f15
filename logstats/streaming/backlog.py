"""Limits how many messages of each partition a batch takes, for sources that only limit whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def limited_stream(messages: DataFrame, folder: str, records: int, every: str | None = None) -> tuple[DataFrame, StreamingQuery]:
    """``messages`` as a stream whose batches hold at most ``records`` messages of each partition, and the query that feeds it.

    The feeding query deals messages into files by ranges of ``records`` offsets; the returned stream takes one file for each batch. Both
    remember in ``folder`` what they have taken. The files of a batch appear together, by renaming their folder, so a failure neither repeats
    nor loses messages. Without ``every`` the query has dealt everything available on return; with it, it goes on at that interval until stopped.
    """
    if records < 1:
        raise ValueError("records must be at least 1")
    spark = messages.sparkSession

    def deal(batch: DataFrame, batch_id: int) -> None:
        ranges = batch.withColumn("range", F.floor(F.col("offset") / records))
        hadoop = spark._jvm.org.apache.hadoop.fs
        dealt, ready = (hadoop.Path(f"{folder}/{part}/batch={batch_id}") for part in ("dealing", "backlog"))
        files = ready.getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(ready):  # else a run that failed later has dealt this batch
            ranges.repartition("range").write.mode("overwrite").partitionBy("range").parquet(dealt.toString())
            files.mkdirs(ready.getParent())
            if not files.rename(dealt, ready):
                raise OSError(f"cannot rename {dealt.toString()}")

    writer = messages.writeStream.option("checkpointLocation", f"{folder}/intake").foreachBatch(deal)
    feeding = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    if not every:
        feeding.awaitTermination()
    reader = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1)
    return reader.parquet(f"{folder}/backlog/batch=*/range=*"), feeding
