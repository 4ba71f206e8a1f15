"""Parsed inputs shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.functions.time import month_of
from logstats.sources.delimited import LAUNCH, PLAY, PLAY_LEGACY, Parsed, parse_delimited
from logstats.sources.tables import read_table


class PowerOnSource(TypedDict, total=False):
    """What a power-on job reads; without options, the whole tables of the data folder."""

    #: Power-on rows, such as ``read_launch_log(...).rows`` or ``read_launch_parquet(...)``.
    launch: DataFrame
    #: Registry rows, such as ``read_jdbc(...)`` or a stored snapshot.
    registry: DataFrame
    #: Months (``yyyyMM``) to report on; of a log stored by month, only their folders are read.
    months: Sequence[str | int] | str | int


def launch_parsed(spark: SparkSession, root: str) -> Parsed:
    return parse_delimited(read_table(spark, root, "launch_lines"), LAUNCH)


def launch(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """Valid power-on lines: ``file, mac, version, sp, region, area, date``, or the rows given instead."""
    given, months = source.get("launch"), source.get("months")
    rows = launch_parsed(spark, root).rows if given is None else given
    if months is None:
        return rows
    chosen = [str(m) for m in ([months] if isinstance(months, str | int) else months)]
    return rows.where((F.col("month") if "month" in rows.columns else month_of("date")).isin(chosen))


def registry(spark: SparkSession, root: str, **source: Unpack[PowerOnSource]) -> DataFrame:
    """The hotel device registry as read from its database view, or the rows given instead."""
    given = source.get("registry")
    return read_table(spark, root, "hotel_devices") if given is None else given


def play_parsed(spark: SparkSession, root: str) -> Parsed:
    return parse_delimited(read_table(spark, root, "play_lines"), PLAY)


def play(spark: SparkSession, root: str) -> DataFrame:
    """Valid playback lines of the current layout."""
    return play_parsed(spark, root).rows


def legacy_play_parsed(spark: SparkSession, root: str) -> Parsed:
    return parse_delimited(read_table(spark, root, "legacy_play_lines"), PLAY_LEGACY)
