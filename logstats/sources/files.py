"""Readers for raw log files: a file, a folder or a glob of text lines parsed by layout.

Each reader returns ``Parsed(rows, rejected)``: typed rows of the valid lines (with the file
each came from) and the raw text of the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.sources.delimited import LAUNCH, PLAY, PLAY_LEGACY, Layout, Parsed, parse_delimited
from logstats.sources.launch_json import parse_launch_json
from logstats.sources.tables import read_lines

Paths = str | Sequence[str]


def read_delimited(spark: SparkSession, paths: Paths, sep: str, fields: Sequence[tuple[str, str]],
                   on_error: str = "quarantine", name: str = "delimited") -> Parsed:
    """Lines split on ``sep`` with ``fields`` as ``(name, type)`` pairs in position order.

    Types are ``string``, ``int`` or ``bigint``; a line needs at least as many fields as named.
    """
    layout = Layout(name, sep, tuple(fields))
    return parse_delimited(read_lines(spark, paths), layout, on_error=on_error)


def read_launch_log(spark: SparkSession, paths: Paths, on_error: str = "quarantine") -> Parsed:
    """Six-field ``\\x01`` power-on log: ``mac, version, sp, region, area, date``."""
    return parse_delimited(read_lines(spark, paths), LAUNCH, on_error=on_error)


def read_play_log(spark: SparkSession, paths: Paths, on_error: str = "quarantine") -> Parsed:
    """19-field ``\\x01`` playback log in the current layout (ends with the report time)."""
    return parse_delimited(read_lines(spark, paths), PLAY, on_error=on_error)


def read_play_log_legacy(spark: SparkSession, paths: Paths, on_error: str = "quarantine") -> Parsed:
    """19-field ``\\x01`` playback log in the older layout (has ``definition``, no report time)."""
    return parse_delimited(read_lines(spark, paths), PLAY_LEGACY, on_error=on_error)


def read_launch_json(spark: SparkSession, paths: Paths, run_date: str) -> Parsed:
    """JSON power-on lines, each dated with ``run_date`` (``yyyyMMdd``)."""
    return parse_launch_json(read_lines(spark, paths), run_date)


def read_launch_json_by_file(spark: SparkSession, paths: Paths) -> Parsed:
    """JSON power-on lines dated by the first eight characters of their file name."""
    return parse_launch_json(read_lines(spark, paths))


def log_period_path(root: str, kind: str, period: str) -> str:
    """Path of one period's log under ``root``.

    ``kind="play"`` gives the day file ``<root>/<yyyy>/<M>/<yyyyMMdd>play-vod.log`` (month not
    padded); any other kind gives ``<root><period>.log``.
    """
    base = root.rstrip("/")
    if kind == "play":
        return f"{base}/{period[:4]}/{int(period[4:6])}/{period}play-vod.log"
    return f"{root}{period}.log"


def read_log_period(spark: SparkSession, root: str, kind: str, period: str) -> Parsed:
    """One period's playback (``kind="play"``) or power-on (``kind="launch"``) log."""
    path = log_period_path(root, kind, period)
    return read_play_log(spark, path) if kind == "play" else read_launch_log(spark, path)


LAUNCH_PARQUET_SCHEMA = "mac string, version string, sp string, region string, area string, date string, month string"


def read_launch_parquet(spark: SparkSession, path: str, months: Sequence[str] | None = None) -> DataFrame:
    """Power-on rows from the month-partitioned Parquet written by the compaction job.

    With ``months`` only those month folders are listed and read (partition pruning), so a
    monthly report over years of history touches one month of files.
    """
    df = spark.read.schema(LAUNCH_PARQUET_SCHEMA).parquet(path)
    return df.where(F.col("month").isin(list(months))) if months else df
