"""Readers: raw log lines, JSON lines, Parquet snapshots and JDBC tables to typed DataFrames."""

from logstats.sources.delimited import (
    LAUNCH,
    PLAY,
    PLAY_LEGACY,
    Layout,
    Parsed,
    parse_delimited,
)
from logstats.sources.tables import read_lines, read_parquet, read_table

__all__ = [
    "LAUNCH",
    "PLAY",
    "PLAY_LEGACY",
    "Layout",
    "Parsed",
    "parse_delimited",
    "read_lines",
    "read_parquet",
    "read_table",
]
