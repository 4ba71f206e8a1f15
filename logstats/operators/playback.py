"""Playback statistics: hourly profiles, rankings, totals, concurrent plays and titles watched together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logstats.functions.time import hour_of, play_time, seconds_between
from logstats.operators.ranking import top_ranked, with_sessions
from logstats.operators.relational import filter_equals


def hourly_plays(play: DataFrame, media_id: int | None = None, source: str = "month") -> DataFrame:
    """``mediaId, mediaName, hour, count`` of one title, latest hour first.

    ``source`` picks the time field the hour is cut from: ``month`` (the report time),
    ``startPlayTime`` or ``endPlayTime``. Hours without plays are absent. Without ``media_id``
    the title with the most plays is taken (ties: smallest id), from the same counts.
    """
    rows = play if media_id is None else filter_equals(play, "mediaId", media_id)
    counts = rows.groupBy("mediaId", "mediaName", hour_of(source, source).alias("hour")).agg(
        F.count("*").alias("count")
    )
    if media_id is None:
        titles = counts.groupBy("mediaId").agg(
            F.sum("count").alias("plays"), F.collect_list(F.struct("mediaName", "hour", "count")).alias("hours")
        )
        top = titles.orderBy(F.desc("plays"), F.asc("mediaId")).limit(1)
        counts = top.select("mediaId", F.inline("hours"))
    return counts.orderBy(F.desc("hour"), F.asc("mediaName"))


def media_hourly_profile(play: DataFrame, source: str = "startPlayTime") -> DataFrame:
    """``mediaId, mediaName, hour, plays, watch_seconds`` for every title and hour."""
    return play.groupBy("mediaId", "mediaName", hour_of(source, source).alias("hour")).agg(
        F.count("*").alias("plays"), F.sum("playTimeLength").cast("bigint").alias("watch_seconds")
    )


def completion_rates(play: DataFrame) -> DataFrame:
    """``mediaId, mediaName, plays, completed, completion_rate`` per title as written.

    A play is completed if it lasted at least the show's length; plays of shows without a positive length are left out.
    """
    judged = play.where(F.col("showTimeLength") > 0)
    counts = judged.groupBy("mediaId", "mediaName").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("playTimeLength") >= F.col("showTimeLength")).alias("completed"))
    return counts.withColumn("completion_rate", F.col("completed") / F.col("plays"))


def daily_watch_time(play: DataFrame) -> DataFrame:
    """``day, mediaName, plays, watch_seconds`` per report day and title name.

    The day is the date in the first eight characters of the report time; records whose report
    time does not start with a real date are left out. Negative lengths are summed as they are.
    """
    day = F.when(F.col("month").rlike("^[0-9]{8}"), F.try_to_date(F.substring("month", 1, 8), "yyyyMMdd"))
    rows = play.select(day.alias("day"), "mediaName", "playTimeLength").where(F.col("day").isNotNull())
    return rows.groupBy("day", "mediaName").agg(
        F.count("*").alias("plays"), F.sum("playTimeLength").cast("bigint").alias("watch_seconds")
    )


def play_totals(play: DataFrame) -> DataFrame:
    """``plays, devices``: plays (repeats counted) and distinct boxes that played anything."""
    return play.agg(F.count("*").alias("plays"), F.count_distinct("mac").alias("devices"))


def rank_media_by_plays(play: DataFrame, n: int | None = None) -> DataFrame:
    """``mediaName, mediaId, plays, rank`` by plays descending, ties by id then name."""
    counts = play.groupBy("mediaName", "mediaId").agg(F.count("*").alias("plays"))
    order = [F.desc("plays"), F.asc("mediaId"), F.asc("mediaName")]
    return top_ranked(counts, order, n).select("mediaName", "mediaId", "plays", "rank")


def rank_media_by_watch_time(play: DataFrame, n: int | None = None) -> DataFrame:
    """``mediaName, watch_seconds, rank`` by total play length per title name, ties by name."""
    sums = play.groupBy("mediaName").agg(F.sum("playTimeLength").cast("bigint").alias("watch_seconds"))
    order = [F.desc("watch_seconds"), F.asc("mediaName")]
    return top_ranked(sums, order, n).select("mediaName", "watch_seconds", "rank")


def first_plays(play: DataFrame, n: int = 10, order: list[Column] | None = None) -> DataFrame:
    """The first ``n`` records, in file order or after sorting by ``order``."""
    return (play.orderBy(*order) if order else play).limit(n)


def top_n_plays(play: DataFrame, n: int = 2, min_seconds: int = 20) -> DataFrame:
    """The ``n`` longest plays of at least ``min_seconds``, ties by box, start time and title."""
    rows = play.where(F.col("playTimeLength") >= min_seconds).select(
        "mac", "mediaId", "startPlayTime", "playTimeLength"
    )
    order = [F.desc("playTimeLength"), F.asc("mac"), F.asc("startPlayTime"), F.asc("mediaId")]
    return rows.orderBy(*order).limit(n)


def with_device_hash(play: DataFrame) -> DataFrame:
    """``mac, mediaId, mac_hash``: the 32-bit hash of the box address that Spark SQL's ``hash`` gives, for bucketing boxes."""
    return play.select("mac", "mediaId", F.hash("mac").alias("mac_hash"))


def timed_plays(play: DataFrame, line: str) -> DataFrame:
    """``play`` with ``start`` and ``end`` as timestamps, once for each value of the column ``line``.

    Plays whose times aren't real, or that don't end after their start and within 24 hours, are left out.
    """
    timed = play.withColumns({"start": play_time("startPlayTime"), "end": play_time("endPlayTime")})
    day = F.expr("interval 24 hours")
    return timed.where((F.col("end") > F.col("start")) & (F.col("end") <= F.col("start") + day)).dropDuplicates([line])


def peak_concurrent_plays(plays: DataFrame) -> DataFrame:
    """``day, peak, peak_time``: the most plays running at one moment of each day, and the first such moment.

    ``plays`` has ``start`` and ``end``, which is excluded; a play across midnight runs on both days. Starts and ends are summed up per second
    before the running sum, so a day has at most 86,400 rows to add, however many plays it has.
    """
    midnight = F.to_date("end").cast("timestamp_ntz")
    next_day = (F.to_date("start") < F.to_date("end")) & (F.col("end") > midnight)
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("by"))
    ends_same_day = F.to_date("start") == F.to_date("end")
    changes = F.when(ends_same_day, F.array(change(F.col("start"), 1), change(F.col("end"), -1))).when(
        next_day, F.array(change(F.col("start"), 1), change(midnight, 1), change(F.col("end"), -1))).otherwise(F.array(change(F.col("start"), 1)))
    seconds = plays.select(F.inline(changes)).groupBy("at").agg(F.sum("by").alias("by"))
    running = F.sum("by").over(Window.partitionBy("day").orderBy("at"))
    counted = seconds.withColumn("day", F.to_date("at")).withColumn("running", running)
    top = F.min(F.struct((-F.col("running")).alias("fewer"), "at")).alias("top")
    return counted.groupBy("day").agg(top).select("day", (-F.col("top.fewer")).alias("peak"), F.col("top.at").alias("peak_time"))


def also_watched(play: DataFrame, n: int = 10) -> DataFrame:
    """``mediaId, also_mediaId, together, similarity, rank``: the ``n`` titles that share most viewers with each title.

    A viewer is a box on one day of the start time. ``similarity`` is the share of viewers of both titles among those of either one; ties go by
    ``together``, then by id. Viewers with the same titles are counted before titles are paired, and pairs are summed before they are shuffled.
    """
    titles = play.select("mac", F.substring("startPlayTime", 1, 10).alias("day"), "mediaId").distinct()
    viewers = titles.groupBy("mediaId").agg(F.count("*").alias("viewers"))
    baskets = titles.groupBy("mac", "day").agg(F.array_sort(F.collect_set("mediaId")).alias("titles")).where(F.size("titles") > 1)
    baskets = baskets.groupBy("titles").agg(F.count("*").alias("times"))
    first = baskets.select("times", "titles", F.posexplode("titles").alias("place", "a"))
    pairs = first.select("times", "a", F.explode(F.slice("titles", F.col("place") + 2, F.size("titles"))).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.sum("times").cast("bigint").alias("together"))
    of = lambda key: viewers.select(F.col("mediaId").alias(key), F.col("viewers").alias(f"of_{key}"))
    either = F.col("of_a") + F.col("of_b") - F.col("together")
    pairs = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("similarity", F.col("together") / either)
    ways = F.array(F.struct(F.col("a").alias("mediaId"), F.col("b").alias("also_mediaId")), F.struct(F.col("b").alias("mediaId"), F.col("a").alias("also_mediaId")))
    both = pairs.select(F.inline(ways), "together", "similarity")
    order = Window.partitionBy("mediaId").orderBy(F.desc("similarity"), F.desc("together"), F.asc("also_mediaId"))
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def viewing_sessions(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``mac, session_start, session_end, plays, titles, watched_seconds``: the sittings in which a box played titles.

    ``plays`` has ``mac, mediaId, start, end``. A play joins the box's session if it starts at most ``gap_minutes`` after the latest end in it so
    far. Time during which several plays ran counts once.
    """
    joined = with_sessions(plays.select("mac", "mediaId", "start", "end"), "mac", F.make_dt_interval(mins=F.lit(gap_minutes)))
    new = F.greatest(F.lit(0), seconds_between(F.greatest("start", "covered_until"), "end"))
    return joined.groupBy("mac", "session_start").agg(
        F.max("end").alias("session_end"), F.count(F.lit(1)).alias("plays"), F.count_distinct("mediaId").alias("titles"), F.sum(new).alias("watched_seconds"))


def viewing_forecast(plays: DataFrame, as_of: Column, weeks: int = 4) -> DataFrame:
    """``region, hour, plays, forecast`` for each region and hour of the seven days after the date ``as_of``.

    ``plays`` has ``region, start`` and ``times``, the number of plays. The forecast is the mean of the same hour of the week over the last ``weeks`` weeks, or over the full
    weeks that the log covers (at least one). ``plays`` is what was played: 0 if nothing, null on days after the end of the log. Plays are
    counted per region and hour first; everything after that is small.
    """
    hours = plays.groupBy("region", F.to_date("start").alias("day"), F.hour("start").alias("hour")).agg(F.sum("times").alias("n")).withColumn("as_of", as_of)
    ahead = F.date_diff("day", "as_of")  # 1 to 7: the week to forecast
    back = F.floor((7 - ahead) / 7)  # weeks before that one
    span = hours.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    slot = (F.pmod(ahead - 1, F.lit(7)) * 24 + F.col("hour")).cast("int")
    slots = hours.where(ahead <= 7).groupBy("region", "as_of", slot.alias("slot")).agg(
        F.sum(F.when(back.between(1, weeks), F.col("n"))).alias("before"), F.sum(F.when(back == 0, F.col("n"))).alias("plays"))
    known = hours.where(ahead <= 0).select("region", "as_of").distinct()
    week = known.crossJoin(F.broadcast(span)).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(167))))  # span is one row
    rows = week.join(slots.drop("as_of"), ["region", "slot"], "left")
    covered = F.greatest(F.lit(1), F.least(F.lit(weeks), F.floor((F.date_diff("as_of", "first_day") + 1) / 7)))
    hour = F.date_add("as_of", 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("slot"))
    played = F.when(F.to_date(hour) <= F.col("last_day"), F.coalesce("plays", F.lit(0)))
    return rows.select("region", hour.alias("hour"), played.alias("plays"), (F.coalesce("before", F.lit(0)) / covered).alias("forecast"))


#: Columns of the playback history, for both log layouts.
HISTORY = (
    "day date, mac string, version string, typecode string, sp string, region string, area string, mediaId int, mediaName string, columnId int, "
    "columnName string, contentId int, contentName string, definition string, showTimeLength bigint, startPlayTime string, endPlayTime string, "
    "playTimeLength bigint, playType int, chargeType int, month string")


def history_rows(play: DataFrame) -> DataFrame:
    """Plays of either layout in the columns of ``HISTORY``; ``day`` is the date of a real start time, and missing columns are null."""
    day = F.to_date(play_time("startPlayTime"))
    columns = {name: kind for name, kind in (c.split() for c in HISTORY.split(", "))}
    return play.select(day.alias("day"), *(
        (F.col(c) if c in play.columns else F.lit(None).cast(t)).alias(c) for c, t in columns.items() if c != "day"))
