"""Date and time columns: month and hour slices of log strings, playback times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstats.functions.fields import ColumnOrName, _col

#: Where the two-character hour sits in each playback time field (1-based start position).
HOUR_POSITIONS = {"month": 9, "startPlayTime": 12, "endPlayTime": 12}


def month_of(date: ColumnOrName) -> Column:
    """First six characters of a ``yyyyMMdd`` date: the ``yyyyMM`` month."""
    return F.substring(_col(date), 1, 6)


def hour_of(c: ColumnOrName, source: str = "month") -> Column:
    """Two-character hour of a playback time field; shorter fields give a shorter (or empty) hour.

    ``source`` names the field the column holds: ``month`` (report time ``yyyyMMddHH…``),
    ``startPlayTime`` or ``endPlayTime`` (``yyyy-MM-dd HH:mm:ss``).
    """
    return F.substring(_col(c), HOUR_POSITIONS[source], 2)


def play_time(c: ColumnOrName) -> Column:
    """Local timestamp of a ``yyyy-MM-dd HH:mm:ss`` field; NULL unless it names a real date and time."""
    t = _col(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), t.try_cast("timestamp_ntz"))


def local_time(epoch_seconds: ColumnOrName, zone: str) -> Column:
    """Clock time in ``zone`` at a number of seconds since 1970, whatever the session's own zone is."""
    since = F.make_dt_interval(secs=_col(epoch_seconds).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit("1970-01-01").cast("timestamp_ntz") + since)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from one local timestamp to another."""
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")
