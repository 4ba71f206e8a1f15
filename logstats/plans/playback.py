"""Playback jobs: ingest, per-day logs, hourly tracking and export, rankings and totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.config import materialize, run_folder
from logstats.functions.time import play_time
from logstats.operators import playback as P
from logstats.plans import inputs
from logstats.sinks.files import append_new_rows, store_parsed, write_csv
from logstats.sinks.publish import KeyValueClient, apply_commands, list_commands
from logstats.sources.delimited import PLAY, PLAY_LEGACY, parse_delimited, tag_delimited
from logstats.sources.tables import read_table

#: Seconds a published hourly list lives (seven days).
TRACK_TTL = 604800


def play_log_ingest(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed rows of the current 19-field playback layout; malformed lines are quarantined."""
    tagged = tag_delimited(read_table(spark, root, "play_lines"), PLAY)
    return store_parsed(tagged, run_folder(spark, "play_rows"), quarantine or run_folder(spark, "play_quarantine"))


def legacy_play_log_ingest(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed rows of the older 19-field playback layout; malformed lines are quarantined."""
    tagged = tag_delimited(read_table(spark, root, "legacy_play_lines"), PLAY_LEGACY)
    return store_parsed(tagged, run_folder(spark, "legacy_play_rows"), quarantine or run_folder(spark, "legacy_play_quarantine"))


def unified_play_history(spark: SparkSession, root: str, store: str | None = None, quarantine: str | None = None) -> DataFrame:
    """One typed history of the plays in both log layouts, stored by day.

    Each distinct play is stored once, also if a run is repeated or its logs overlap with earlier ones. Malformed lines go to a quarantine table
    with their file. Returns the whole stored history.
    """
    quarantine = quarantine or run_folder(spark, "history_quarantine")
    plays = [
        P.history_rows(store_parsed(tag_delimited(read_table(spark, root, table), layout), run_folder(spark, f"{table}_rows"), quarantine))
        for table, layout in (("play_lines", PLAY), ("legacy_play_lines", PLAY_LEGACY))]
    return append_new_rows(plays[0].unionByName(plays[1]), store or run_folder(spark, "play_history"), "day")


def play_file(day: str) -> str:
    """Relative path of a day's playback file: ``play/<yyyy>/<M>/<yyyyMMdd>play-vod.log``."""
    return f"play/{day[:4]}/{int(day[4:6])}/{day}play-vod.log"


def _play_file_column(day: Column) -> Column:
    month = F.substring(day, 5, 2).cast("int").cast("string")
    return F.concat(F.lit("play/"), F.substring(day, 1, 4), F.lit("/"), month, F.lit("/"), day,
                    F.lit("play-vod.log"))


def _latest_play_day(lines: DataFrame) -> Column:
    return lines.select(
        F.max(F.regexp_extract("file", r"([0-9]{8})play-vod\.log$", 1))
    ).scalar()


def play_log_for_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Parsed plays of one day's file (default: the latest day), whatever times they hold.

    The file path decides, so late records filed that day are included; the path filter is
    pushed down to the scan.
    """
    lines = read_table(spark, root, "play_lines")
    path = F.lit(play_file(day)) if day else _play_file_column(_latest_play_day(lines))
    rows = parse_delimited(lines.where(F.col("file") == path), PLAY).rows
    return rows.select("mac", "mediaId", "mediaName", "startPlayTime", "endPlayTime",
                       "playTimeLength", "month")


def play_first_records(spark: SparkSession, root: str, day: str | None = None, n: int = 10) -> DataFrame:
    """The playback "rank" endpoint: the first ``n`` parsed records of a day's log."""
    return P.first_plays(play_log_for_day(spark, root, day), n)


def media_hourly_track(spark: SparkSession, root: str, media_id: int | None = None,
                       client_factory: Callable[[], KeyValueClient] | None = None,
                       outbox: str | None = None) -> DataFrame:
    """Plays of one title per hour of the report time, published as list ``mediaId:<id>``.

    Each item is ``name,hour,count`` (the whole name, commas included); the list is replaced
    in one step, latest hour first, and expires after seven days. When the title has no plays
    its list is deleted. Default title: the most played one.
    """
    play = inputs.play(spark, root)
    hourly = P.hourly_plays(play, media_id, "month")
    hourly = materialize(hourly.withColumn(
        "item", F.concat_ws(",", F.col("mediaName"), F.col("hour"), F.col("count").cast("string"))
    ))
    commands = list_commands(
        hourly,
        key=F.concat(F.lit("mediaId:"), F.col("mediaId").cast("string")),
        item=F.col("item"),
        order=[("hour", False), ("mediaName", True)],
        ttl=TRACK_TTL,
        empty_keys=[f"mediaId:{media_id}"] if media_id is not None else [],
    )
    if client_factory is None and outbox is None:
        outbox = run_folder(spark, "media_track_outbox")
    apply_commands(commands, client_factory, outbox)
    return hourly


def media_hourly_export(spark: SparkSession, root: str, media_id: int | None = None,
                        target: str | None = None) -> DataFrame:
    """Plays of one title per hour of the end time, exported as header-less CSV (overwrite)."""
    play = inputs.play(spark, root)
    hourly = materialize(P.hourly_plays(play, media_id, "endPlayTime"))
    write_csv(hourly, target or run_folder(spark, "media_hourly_export"), mode="overwrite")
    return hourly


def legacy_media_hourly(spark: SparkSession, root: str, media_id: int | None = None) -> DataFrame:
    """Plays of one title per hour of the start time, from the older log layout."""
    play = inputs.legacy_play_parsed(spark, root).rows
    return P.hourly_plays(play, media_id, "startPlayTime")


def media_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Plays and watch time per title and hour of the start time, across all titles."""
    return P.media_hourly_profile(inputs.play(spark, root))


def title_daily_watch_time(spark: SparkSession, root: str) -> DataFrame:
    """Plays and watch seconds per report day and title name (the daily form of the ranking)."""
    return P.daily_watch_time(inputs.play(spark, root))


def media_completion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per title, the share of plays watched to the end, to spot titles that viewers abandon."""
    return P.completion_rates(inputs.play(spark, root))


def _distinct_plays(spark: SparkSession, root: str) -> DataFrame:
    """Valid plays with a hash of their line, by which repeated lines are told."""
    lines = read_table(spark, root, "play_lines").withColumn("line", F.md5("value"))
    return parse_delimited(lines, PLAY, keep=("line",)).rows


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the most plays running at the same moment and when that was reached, to size the video servers."""
    return P.peak_concurrent_plays(P.timed_plays(_distinct_plays(spark, root), "line").select("start", "end"))


def viewing_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each box's plays joined into sessions, to see how long guests watch in one sitting and how many titles they go through."""
    return P.viewing_sessions(P.timed_plays(_distinct_plays(spark, root), "line"), gap_minutes)


def viewing_forecast(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Expected plays of each region for every hour of the week after ``as_of``, so that video servers can be sized ahead.

    Without ``as_of`` (a date), the last week of the log is forecast from the time before it.
    """
    plays = _distinct_plays(spark, root).select("region", play_time("startPlayTime").alias("start"), "line")
    plays = plays.where(F.col("start").isNotNull()).dropDuplicates(["line"])
    counted = materialize(plays.groupBy("region", "start").agg(F.count("*").alias("times")))
    day = F.lit(as_of).cast("date") if as_of else counted.select(F.date_sub(F.to_date(F.max("start")), 7)).scalar()
    return P.viewing_forecast(counted, day)


def also_watched_titles(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For each title, the ``n`` titles most often watched by the same guests, for a suggestion row on the hotel screen."""
    return P.also_watched(inputs.play(spark, root), n)


def play_totals(spark: SparkSession, root: str) -> DataFrame:
    """Number of plays and of distinct boxes that played anything."""
    return P.play_totals(inputs.play(spark, root))


def rank_media_by_plays(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Titles ranked by plays; with ``n`` only the top ``n``."""
    return P.rank_media_by_plays(inputs.play(spark, root), n)


def rank_media_by_watch_time(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Title names ranked by total watch time; with ``n`` only the top ``n``."""
    return P.rank_media_by_watch_time(inputs.play(spark, root), n)


def play_device_hash(spark: SparkSession, root: str) -> DataFrame:
    """Each play with a 32-bit hash of its box address."""
    return P.with_device_hash(inputs.play(spark, root))


def top_n_plays(spark: SparkSession, root: str, n: int = 2, min_seconds: int = 20) -> DataFrame:
    """The ``n`` longest plays of at least ``min_seconds`` seconds."""
    return P.top_n_plays(inputs.play(spark, root), n, min_seconds)
