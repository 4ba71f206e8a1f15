"""Ranks and neighbours over a total order, computed without moving all rows of a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logstats.config import materialize


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partition_by: list[str] | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order`` (within ``partition_by``).

    ``order`` must be total (break ties explicitly) for ranks to be reproducible. The rows are
    range-partitioned and sorted by Spark; each row's position is then its partition's offset
    (from a table with one row per partition) plus its index inside the partition. No task
    ever holds more than one range partition, unlike a window without a partition key.
    With ``partition_by``, rows are ordered by those columns first and the position of each
    group's first row is subtracted (one row per group).
    """
    keys = [F.col(c) for c in (partition_by or [])] + list(order)
    ordered = df.orderBy(*keys).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")
    )
    ordered = materialize(ordered, "ranked")
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_pos") - F.col("_first") + 1
    ranked = ordered.join(F.broadcast(offsets), "_part").withColumn(name, position)
    if partition_by:
        starts = ranked.groupBy(*partition_by).agg(F.min(name).alias("_start"))
        ranked = ranked.join(starts, partition_by).withColumn(name, F.col(name) - F.col("_start") + 1).drop("_start")
    return ranked.drop("_part", "_pos", "_first", "_before").withColumn(name, F.col(name).cast("int"))


def top_ranked(df: DataFrame, order: list[Column], n: int | None, name: str = "rank") -> DataFrame:
    """All rows ranked by ``order`` or, with ``n``, only the first ``n`` (a top-n report).

    The top-n path sorts map-side and keeps ``n`` rows per task (``TakeOrderedAndProject``).
    """
    if n is None:
        return global_rank(df, order, name)
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def _in_order(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, with ``_part`` and ``_pos``, stored so that both stay as they are."""
    ordered = df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
    return materialize(ordered, "ordered")


def with_neighbours(df: DataFrame, order: list[str], before: str = "previous", after: str = "next") -> DataFrame:
    """Adds the rows before and after each row in ascending ``order``, as structs; null where there is none.

    The rows are range-partitioned by the whole order, so even the rows of one hot key are spread. Rows look around within their own
    range; across its ends they take rows from a table with one row for each range.
    """
    row = F.struct(*df.columns)
    ordered = _in_order(df, order)
    ends = ordered.groupBy("_part").agg(F.min_by(row, F.col("_pos")).alias("_low"), F.max_by(row, F.col("_pos")).alias("_high"))
    ranges = Window.orderBy("_part")  # as many rows as ranges
    around = ends.select("_part", F.lag("_high").over(ranges).alias("_before"), F.lead("_low").over(ranges).alias("_after"))
    own = Window.partitionBy("_part").orderBy("_pos")
    looked = ordered.withColumns({before: F.lag(row).over(own), after: F.lead(row).over(own)}).join(F.broadcast(around), "_part")
    return looked.select(*df.columns, F.coalesce(before, "_before").alias(before), F.coalesce(after, "_after").alias(after))


def with_previous(df: DataFrame, order: list[str], name: str = "previous") -> DataFrame:
    """Adds ``name``: the row before each row in ascending ``order``, as a struct; null for the first row of all."""
    return with_neighbours(df, order, name, "_next").drop("_next")


def _running_max(ordered: DataFrame, value: Column, name: str, last: int) -> DataFrame:
    """Adds ``name``: the largest ``value`` among the rows up to ``last`` rows from each row of an ``_in_order`` table."""
    own = F.max(value).over(Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, last))
    tops = ordered.groupBy("_part").agg(F.max(value).alias("_top"))
    ranges = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # as many rows as ranges
    carried = tops.select("_part", F.max("_top").over(ranges).alias("_carried"))
    return ordered.withColumn(name, own).join(F.broadcast(carried), "_part").withColumn(name, F.greatest(name, "_carried")).drop("_carried")


def with_sessions(spans: DataFrame, key: str, gap: Column) -> DataFrame:
    """Adds ``session_start`` and ``covered_until`` to rows with ``start`` and ``end``.

    In order of start, a row joins the running session of its ``key`` if it starts at most ``gap`` after the latest end so far, which is
    ``covered_until`` (null for the first row of a session). Rows are ordered by key first, so the largest pair of key and end so far
    belongs to the row's own key, if that has earlier rows. That makes it a running maximum over all rows, and a hot key is spread over tasks.
    """
    ordered = _running_max(_in_order(spans, [key, "start", "end"]), F.struct(key, "end"), "_latest", -1)
    joins = F.coalesce((F.col(f"_latest.{key}") == F.col(key)) & (F.col("start") <= F.col("_latest.end") + gap), F.lit(False))
    marked = ordered.withColumn("covered_until", F.when(joins, F.col("_latest.end")))
    opened = F.when(F.col("covered_until").isNull(), F.struct(key, "start"))
    found = _running_max(marked, opened, "_opened", 0)
    return found.select(*spans.columns, F.col("_opened.start").alias("session_start"), "covered_until")
