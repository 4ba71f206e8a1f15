"""Base stations: how long subscribers stay at each of them, their top stations, and how they move between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logstats.functions.time import local_time
from logstats.operators.ranking import with_neighbours, with_previous

ENTER = "1"


def dwell_time(station_log: DataFrame) -> DataFrame:
    """``mobile, station, dwell``: leave times minus enter times per subscriber and station.

    Events are not paired: a row with flag exactly ``"1"`` enters (its time is subtracted),
    any other flag leaves (added). Unmatched or repeated events therefore shift the sum, which
    can become negative. The sum is combined map-side before the shuffle.
    """
    signed = F.when(F.col("flag") == ENTER, -F.col("time")).otherwise(F.col("time"))
    return station_log.groupBy("mobile", "station").agg(F.sum(signed).cast("bigint").alias("dwell"))


def rank_stations(dwell: DataFrame, k: int | None = None) -> DataFrame:
    """Adds ``rank``: 1-based position within the subscriber by dwell descending, ties by station.

    With ``k`` only ranks ``<= k`` are kept; Spark then keeps at most ``k`` rows per subscriber
    in each task before the shuffle (a group limit), so a subscriber with many stations costs
    little.
    """
    w = Window.partitionBy("mobile").orderBy(F.desc("dwell"), F.asc("station"))
    ranked = dwell.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def dwell_with_coordinates(dwell: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join with station coordinates; pairs at unknown stations are dropped.

    Spark broadcasts the station table if it measures small enough, else shuffles both sides.
    """
    coords = stations.select("station", "lon", "lat")
    return dwell.join(coords, "station").select("mobile", "station", "dwell", "lon", "lat")


def top_located_stations(dwell: DataFrame, stations: DataFrame, k: int = 2) -> DataFrame:
    """Top ``k`` stations per subscriber among those with coordinates (joined before ranking)."""
    return rank_stations(dwell_with_coordinates(dwell, stations), k)


def station_flows(station_log: DataFrame) -> DataFrame:
    """``from_station, to_station, moves, subscribers``: how often subscribers went from one station to another.

    A move is two neighbouring enters of a subscriber, by time and then station, at different stations. Repeated events count once.
    Events are ordered over all subscribers at once, so one with very many events is spread over tasks.
    """
    enters = station_log.where(F.col("flag") == ENTER).select("mobile", "time", "station").distinct()
    steps = with_previous(enters, ["mobile", "time", "station"])
    moves = steps.where((F.col("previous.mobile") == F.col("mobile")) & (F.col("previous.station") != F.col("station")))
    per_mobile = moves.groupBy(F.col("previous.station").alias("from_station"), F.col("station").alias("to_station"), "mobile").agg(F.count("*").alias("n"))
    return per_mobile.groupBy("from_station", "to_station").agg(F.sum("n").cast("bigint").alias("moves"), F.count("*").alias("subscribers"))


def paired_events(station_log: DataFrame) -> DataFrame:
    """``mobile, station, time, event, leave_time`` of each distinct event that opens a stay or belongs to none.

    ``event`` is ``enter`` or ``leave``. The events of a subscriber at a station are in order of time, leaves before enters at equal times. An
    enter directly followed by a leave has its time as ``leave_time``; every other event is unmatched and has none. Events are ordered over all
    subscribers at once, so one with very many events is spread over tasks.
    """
    events = station_log.select("mobile", "station", "time", (F.col("flag") == ENTER).alias("enters")).distinct()
    steps = with_neighbours(events, ["mobile", "station", "time", "enters"])
    here = lambda other: (F.col(f"{other}.mobile") == F.col("mobile")) & (F.col(f"{other}.station") == F.col("station"))
    closed = F.coalesce(F.col("enters") & here("next") & ~F.col("next.enters"), F.lit(False))
    closes = F.coalesce(~F.col("enters") & here("previous") & F.col("previous.enters"), F.lit(False))
    return steps.where(~closes).select(
        "mobile", "station", "time", F.when(F.col("enters"), "enter").otherwise("leave").alias("event"), F.when(closed, F.col("next.time")).alias("leave_time"))


def daily_visitors(station_log: DataFrame, zone: str = "UTC") -> DataFrame:
    """``station, day, visitors``: distinct subscribers with any event at a station on a calendar day of ``zone``."""
    day = F.to_date(local_time("time", zone))
    return station_log.groupBy("station", day.alias("day")).agg(F.count_distinct("mobile").alias("visitors"))
