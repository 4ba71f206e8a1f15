"""Values that are almost valid, open id ranges, verbatim exports and folders that belong together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from logstats.operators.kpi import approx_daily_active_users
from logstats.operators.playback import completion_rates
from logstats.plans import usage
from logstats.sinks.files import write_csv
from logstats.streaming.runner import stream_folders


def test_empty_accounts_count_in_sketches(spark):
    rows = [("1", a) for a in ("", "a", "b", "a")]
    events = spark.createDataFrame(rows, "event_type string, account string").withColumn("event_time", F.lit("2024-05-01 10:00:00").cast("timestamp_ntz"))
    assert approx_daily_active_users(events).first().active_users == 3


def test_no_id_is_beyond_the_open_range(spark, scratch):
    rows = [("5", "c", "m"), (str(2**70), "c", "m"), ("x", "c", "m"), ("7\n", "c", "m")]
    full = "id string, customerId string, mac string"
    table = spark.createDataFrame(rows, full).withColumns({c: F.lit("") for c in ("provinceId", "cityId", "countyId", "areaCode", "customerName")}).withColumn("status", F.lit(1))
    table.write.parquet(f"{scratch}/open/hotel_devices.parquet")
    ids = lambda **options: sorted(r.id for r in usage.registry_range_read(spark, f"{scratch}/open", **options).collect())
    assert ids() == ids(partitions=3) == sorted(["5", str(2**70)])
    assert ids(lo=6) == [str(2**70)] and ids(hi=6) == ["5"]


def test_csv_keeps_values(spark, scratch):
    titles = [" GOLDEN 0 ", 'a "quoted", title', "plain"]
    write_csv(spark.createDataFrame([(t,) for t in titles], "title string"), f"{scratch}/titles")
    read = spark.read.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(f"{scratch}/titles")
    assert sorted(r[0] for r in read.collect()) == sorted(titles)


def test_stream_folders_come_in_pairs(spark):
    for folders in (("out", None), (None, "checkpoint")):
        with pytest.raises(ValueError):
            stream_folders(spark, "job", *folders)


def test_plays_to_the_end(spark):
    plays = [(1, "a", 10, 10), (1, "a", 10, 9), (1, "a", 10, -5), (1, "A ", 10, 12), (2, "b", 0, 5)]
    found = completion_rates(spark.createDataFrame(plays, "mediaId int, mediaName string, showTimeLength bigint, playTimeLength bigint"))
    assert sorted(map(tuple, found.collect())) == [(1, "A ", 1, 1, 1.0), (1, "a", 3, 1, 1 / 3)]
