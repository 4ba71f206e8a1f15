"""Game activity jobs: event ingest, daily KPIs and retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.config import run_folder
from logstats.operators import kpi as K
from logstats.sinks.files import store_parsed
from logstats.sources.logs import parse_game_events, tag_game_events
from logstats.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return parse_game_events(read_table(spark, root, "game_lines")).rows


def game_event_ingest(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed game events with a local timestamp; bad lines go to a quarantine table."""
    tagged = tag_game_events(read_table(spark, root, "game_lines"))
    return store_parsed(tagged, run_folder(spark, "game_rows"), quarantine or run_folder(spark, "game_quarantine"))


def game_events_in_window(spark: SparkSession, root: str, types: Sequence[str] = ("1", "2"),
                          start: str | None = None, end: str | None = None) -> DataFrame:
    """Events of the given types with ``start <= event_time < end``.

    A missing bound leaves that side open, so without bounds every event of the types is kept.
    """
    chosen = K.filter_event_types(_events(spark, root), *types)
    if start is not None:
        chosen = chosen.where(F.col("event_time") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        chosen = chosen.where(F.col("event_time") < F.lit(end).cast("timestamp_ntz"))
    return chosen.select("event_type", "event_time", "account")


def daily_new_users(spark: SparkSession, root: str) -> DataFrame:
    """Registration events per day."""
    return K.daily_new_users(_events(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts per day that registered or logged in."""
    return K.daily_active_users(_events(spark, root))


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active accounts per day (HLL sketches)."""
    return K.approx_daily_active_users(_events(spark, root))


def next_day_retention(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    """Share of each cohort's registrations whose account logs in ``lag`` days later."""
    return K.retention(_events(spark, root), lag)


def game_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row per day: new users, active users, next-day and seven-day retention."""
    return K.game_kpi_table(_events(spark, root), (1, 7))
