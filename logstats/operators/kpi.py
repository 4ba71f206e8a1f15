"""Game KPIs per day: new users, active users and retention of registration cohorts.

Event types: ``"1"`` register, ``"2"`` login, ``"3"`` logout, ``"4"`` upgrade. Registrations are
not deduplicated: an account that registers twice counts twice, in new users and in its
cohort. Only a login counts as a return. Every figure is computed for all days in one plan;
retention comes from the same per-(day, account) aggregate as the counts, without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGISTER, LOGIN, LOGOUT, UPGRADE = "1", "2", "3", "4"


def filter_time_range(events: DataFrame, start: object, end: object, column: str = "event_time") -> DataFrame:
    """Events with ``start <= time < end`` (half-open)."""
    t = F.col(column)
    return events.where((t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz")))


def filter_event_types(events: DataFrame, *types: str) -> DataFrame:
    """Events whose type is one of ``types`` (exact strings)."""
    if not types:
        raise ValueError("give at least one event type")
    return events.where(F.col("event_type").isin(list(types)))


def filter_type_and_time(events: DataFrame, types: Sequence[str], start: object, end: object) -> DataFrame:
    """Events of the given types inside ``[start, end)``."""
    return filter_time_range(filter_event_types(events, *types), start, end)


def with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("day", F.to_date("event_time"))


def daily_new_users(events: DataFrame) -> DataFrame:
    """``day, new_users``: registration events per day with any event (0 when none)."""
    return with_day(events).groupBy("day").agg(
        F.count_if(F.col("event_type") == REGISTER).alias("new_users")
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """``day, active_users``: distinct accounts that registered or logged in (0 when none).

    Accounts are first reduced per ``(day, account)`` (shuffled on both columns), then counted
    per day, so a day's accounts are spread over many tasks instead of meeting in one.
    """
    return daily_accounts(events).groupBy("day").agg(F.count_if(F.col("active")).alias("active_users"))


def approx_daily_active_users(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """``day, active_users`` from mergeable HLL sketches; exact while a day's count is small.

    The sketch ignores empty strings, so every account goes in with a prefix.
    """
    active = F.when(F.col("event_type").isin(REGISTER, LOGIN), F.col("account"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), active), lg_k))
    return with_day(events).groupBy("day").agg(
        F.coalesce(F.round(estimate), F.lit(0)).cast("bigint").alias("active_users")
    )


def daily_accounts(events: DataFrame) -> DataFrame:
    """``day, account, active``: one row per account and day with an event."""
    return with_day(events).groupBy("day", "account").agg(F.max(F.col("event_type").isin(REGISTER, LOGIN)).alias("active"))


def _daily_figures(events: DataFrame, lags: Sequence[int]) -> DataFrame:
    """``day, dnu, dau, cohort_<lag>…, returned_<lag>…`` for every day with an event.

    A registration counts on its own day and once more ``lag`` days later, as a member of that day's cohort. There it meets
    the account's logins in the same group, so the events are read once and joined with nothing.
    """
    t, own = F.col("event_type"), F.col("place") == 0
    shifts = F.when(t == REGISTER, F.array(*map(F.lit, (0, *lags)))).otherwise(F.array(F.lit(0)))
    counted = with_day(events).select("day", "account", "event_type", F.posexplode(shifts).alias("place", "shift"))
    per_account = counted.groupBy(F.date_add("day", F.col("shift")).alias("day"), "account").agg(
        F.max(own).alias("seen"),
        F.count_if(own & (t == REGISTER)).alias("registrations"),
        F.max(own & (t == LOGIN)).alias("logged_in"),
        F.max(own & t.isin(REGISTER, LOGIN)).alias("active"),
        *[F.count_if(F.col("place") == i).alias(f"cohort_{lag}") for i, lag in enumerate(lags, 1)],
    )
    back = F.col("logged_in") & F.col("account").isNotNull()
    return per_account.groupBy("day").agg(
        F.max("seen").alias("seen"),
        F.sum("registrations").cast("bigint").alias("dnu"),
        F.count_if(F.col("active")).alias("dau"),
        *[F.sum(f"cohort_{lag}").alias(f"cohort_{lag}") for lag in lags],
        *[F.sum(F.when(back, F.col(f"cohort_{lag}")).otherwise(0)).alias(f"returned_{lag}") for lag in lags],
    ).where("seen").drop("seen")


def _rate(lag: int) -> Column:
    return F.when(F.col(f"cohort_{lag}") > 0, F.col(f"returned_{lag}").cast("double") / F.col(f"cohort_{lag}"))


def retention(events: DataFrame, lag: int = 1) -> DataFrame:
    """``day, cohort, returned, rate`` for every day with an event.

    ``cohort`` is the registrations on ``day - lag`` (repeats counted), ``returned`` those whose
    account logs in on ``day``, and ``rate`` their share, NULL for an empty cohort.
    """
    return _daily_figures(events, [lag]).select(
        "day", F.col(f"cohort_{lag}").alias("cohort"), F.col(f"returned_{lag}").alias("returned"), _rate(lag).alias("rate"))


def game_kpi_table(events: DataFrame, lags: Sequence[int] = (1, 7)) -> DataFrame:
    """``day, dnu, dau, d<lag>rr…``: one row per day with new, active and retained users."""
    return _daily_figures(events, lags).select("day", "dnu", "dau", *[_rate(lag).alias(f"d{lag}rr") for lag in lags])
