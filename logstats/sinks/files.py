"""File outputs: text lines, per-key folders, Parquet snapshots and compactions, CSV and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows per output file; bounds file size whatever the partition sizes are.
MAX_RECORDS_PER_FILE = 5_000_000


def tuple_line(*parts: Column) -> Column:
    """Render columns as ``(a,b,…)``; a part may itself be a nested ``tuple_line``."""
    return F.concat(F.lit("("), F.concat_ws(",", *[p.cast("string") for p in parts]), F.lit(")"))


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column frame of strings as text lines."""
    lines.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).text(path)


def write_per_key(df: DataFrame, key: str, order: list[str], path: str, mode: str = "errorifexists") -> None:
    """One output folder per value of ``key``, rows in each folder sorted by ``order``.

    Rows are range-partitioned on ``(key, *order)`` and sorted within each task, so a key
    with very many rows is split over several tasks; its folder then holds several files whose
    names follow the range order, and reading them in name order gives the sorted rows.
    """
    (
        df.repartitionByRange(key, *order)
        .sortWithinPartitions(key, *order)
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(key)
        .parquet(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Parquet output; ``errorifexists`` refuses to replace a snapshot, ``overwrite`` replaces it."""
    writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_parsed(tagged: DataFrame, path: str, quarantine: str) -> DataFrame:
    """Store the lines of a log in one pass over it, and return the valid ones as stored.

    ``tagged`` has the fields of valid lines and ``value, reason`` of the others. Those are then added to ``quarantine``, with their file
    where it is known, from the stored rows.
    """
    tagged.withColumn("rejected", F.col("reason").isNotNull()).write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("rejected").parquet(path)
    stored = tagged.sparkSession.read.schema(tagged.schema.add("rejected", "boolean")).parquet(path)
    reject = [c for c in ("file", "value", "reason") if c in tagged.columns]
    write_parquet(stored.where("rejected").select(*reject), quarantine, mode="append")
    return stored.where("not rejected").drop("value", "reason", "rejected")


def write_partitions_replacing(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it contains.

    Dynamic partition overwrite makes a rerun for the same months safe and leaves other months
    untouched. Rows are sorted by the partition columns within each task, so every task keeps
    one open file at a time instead of shuffling a whole month into one task.
    """
    (
        df.sortWithinPartitions(*partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_new_rows(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Add the rows of ``df`` that the table at ``path`` doesn't hold yet, each once, and return the table.

    Rows are compared in all columns, with those of the same partitions only. As nothing is rewritten, a repeated or resumed run adds nothing
    twice, and other partitions aren't touched. One run at a time may write to a table.
    """
    spark = df.sparkSession
    table = lambda: spark.read.schema(df.schema).parquet(path).select(*df.columns)
    df.limit(0).write.mode("append").partitionBy(partition_by).parquet(path)
    touched = df.select(F.col(partition_by).alias("_touched")).distinct()
    held = table().join(touched, F.col(partition_by).eqNullSafe(F.col("_touched")), "left_semi")
    new = df.subtract(held).sortWithinPartitions(partition_by)
    new.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(partition_by).parquet(path)
    return table()


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Header-less CSV export; values keep their leading and trailing spaces."""
    keep = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode(mode).options(header="false", **keep).csv(path)


def band_report_lines(shares: DataFrame, unit: str) -> DataFrame:
    """``month, ordinal, line``: the report text for each band row of ``band_shares``.

    The first line gives the total; the others give a band's count and percentage.
    """
    pct = F.when(F.col("percentage").isNull(), F.lit("n/a")).otherwise(
        F.format_string("%.2f%%", F.col("percentage"))
    )
    line = F.when(
        F.col("ordinal") == 0, F.format_string(f"total {unit}: %d", F.col("count"))
    ).otherwise(F.format_string(f"{unit} in band %s: %d, %s", F.col("band"), F.col("count"), pct))
    return shares.select("month", "ordinal", line.alias("line"))


def write_band_report(shares: DataFrame, path: str, unit: str = "boxes", mode: str = "errorifexists") -> None:
    """UTF-8 text report, one folder per month: the total line, then one line per band."""
    lines = band_report_lines(shares, unit)
    (
        lines.repartition("month")
        .sortWithinPartitions("month", "ordinal")
        .select("month", "line")
        .write.mode(mode)
        .partitionBy("month")
        .text(path)
    )
