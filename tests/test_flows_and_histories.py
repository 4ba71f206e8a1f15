"""Jobs that add to stored tables, order events over all rows or sweep over time, on small made-up logs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from logstats.operators import dwell, playback as P, usage as U
from logstats.operators.audit import registry_audit
from logstats.operators.ranking import with_neighbours, with_previous, with_sessions
from logstats.plans import game, playback, usage
from logstats.sources.delimited import LAUNCH, PLAY, parse_delimited, tag_delimited
from logstats.sources.tables import read_table


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


# ------------------------------------------------------------------------------------------- ingest

@pytest.mark.parametrize("run, table, reject", [
    (usage.launch_log_ingest, "launch_lines", {"file", "value", "reason"}),
    (usage.launch_json_ingest, "launch_json", {"file", "value", "reason"}),
    (playback.play_log_ingest, "play_lines", {"file", "value", "reason"}),
    (playback.legacy_play_log_ingest, "legacy_play_lines", {"file", "value", "reason"}),
    (game.game_event_ingest, "game_lines", {"value", "reason"}),
])
def test_ingest_reads_the_log_once_and_loses_no_line(spark, scratch, monkeypatch, run, table, reject):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = read_table(spark, data_dir("odd"), table)
    counted = lambda *_: lines.mapInArrow(count, lines.schema)
    monkeypatch.setattr(f"{run.__module__}.read_table", counted)
    quarantine = tempfile.mkdtemp(prefix="run-", dir=scratch) + "/rejected"
    rows = run(spark, "unused", quarantine=quarantine)
    rejected = spark.read.parquet(quarantine)
    assert rows.count() + rejected.count() == lines.count() == read.value
    assert set(rejected.columns) == reject and rejected.where("value is null or reason is null").count() == 0
    assert rejected.count() > 0 and rejected.join(lines, "value", "left_anti").count() == 0


def test_tagged_lines_agree_with_the_parser(spark):
    for table, layout in (("launch_lines", LAUNCH), ("play_lines", PLAY)):
        lines = read_table(spark, data_dir("odd"), table)
        tagged, parsed = tag_delimited(lines, layout), parse_delimited(lines, layout)
        assert rows_of(tagged.where("reason is null").drop("value", "reason")) == rows_of(parsed.rows)
        assert rows_of(tagged.where("reason is not null").select("file", "value", "reason")) == rows_of(parsed.rejected)


def test_json_lines_that_repeat_a_key_are_rejected(spark):
    from logstats.sources.launch_json import parse_launch_json

    lines = spark.createDataFrame([("20240501", '{"mac":"A","mac":"B"}'), ("20240501", '{"mac":"A","x":1}')], "file string, value string")
    parsed = parse_launch_json(lines)
    assert ([r.mac for r in parsed.rows.collect()], parsed.rejected.count()) == (["A"], 1)


# ------------------------------------------------------------------------------------------- stored tables

def test_months_added_singly_or_together_give_the_same_rows(spark, scratch):
    folder = data_dir("sf0.01")
    together = usage.monthly_usage_update(spark, folder)
    store = tempfile.mkdtemp(prefix="run-", dir=scratch) + "/rates"
    months = sorted(r.month for r in usage.device_month_rates(spark, folder).select("month").distinct().collect())
    singly = [usage.monthly_usage_update(spark, folder, store=store, months=m) for m in months]
    assert singly[0].count() == 0 and rows_of(together) == [r for part in singly for r in rows_of(part)]
    # The earlier month comes from the store: the log given here holds the last month only.
    last = usage.inputs.launch(spark, folder, months=months[-1])
    again = usage.monthly_usage_update(spark, folder, store=store, launch=last)
    assert rows_of(again) == rows_of(singly[-1]) and spark.read.parquet(store).select("month").distinct().count() == len(months)
    boxes = usage.registry_snapshot(spark, folder).where("mac is not null").select("mac").distinct().count()
    assert sum(r.boxes for r in again.collect()) == boxes


def test_a_rerun_adds_no_play_twice(spark, scratch):
    store = tempfile.mkdtemp(prefix="run-", dir=scratch) + "/history"
    first = rows_of(playback.unified_play_history(spark, data_dir("odd"), store=store))
    files = set(spark.read.parquet(store).inputFiles())
    assert rows_of(playback.unified_play_history(spark, data_dir("odd"), store=store)) == first
    assert set(spark.read.parquet(store).where("day is not null").inputFiles()) <= files
    more = playback.unified_play_history(spark, data_dir("sf0.001"), store=store)
    assert rows_of(more) == sorted({*first, *rows_of(playback.unified_play_history(spark, data_dir("sf0.001")))}, key=str)


# ------------------------------------------------------------------------------------------- order and time

def test_every_row_finds_the_one_before_it(spark):
    rows = spark.range(0, 5000).select((F.col("id") % 3 == 0).cast("int").alias("k"), F.xxhash64("id").alias("v")).repartition(7)
    found = {(r.k, r.v): r.previous and (r.previous.k, r.previous.v) for r in with_previous(rows, ["k", "v"]).collect()}
    order = sorted(found)
    assert [found[key] for key in order] == [None, *order[:-1]]


@pytest.fixture
def many_ranges(spark):
    """Keeps small tables in several ranges, so that rows have neighbours in other tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_neighbours_and_sessions_across_ranges(spark, many_ranges):
    rows = [(f"box{i % 3}", 7 * i % 1000 * 60, 7 * i % 1000 * 60 + i % 11 * 40 + 1) for i in range(900)]
    spans = spark.createDataFrame(rows, "key string, start int, end int").repartition(5)
    near = with_neighbours(spans, ["key", "start", "end"])
    assert near.select(F.spark_partition_id()).distinct().count() > 1
    order = sorted(rows)
    found = {tuple(r)[:3]: (r.previous and tuple(r.previous), r.next and tuple(r.next)) for r in near.collect()}
    assert found == dict(zip(order, zip([None, *order], [*order[1:], None])))

    want, until, opened, last = [], 0, 0, None
    for key, start, end in order:
        joins = key == last and start <= until + 60
        opened, before = (opened, until) if joins else (start, None)
        want.append((key, start, end, opened, before))
        until, last = max(until, end) if joins else end, key
    assert rows_of(with_sessions(spans, "key", F.lit(60))) == sorted(want, key=str)
    assert with_sessions(spans.where("false"), "key", F.lit(60)).count() == 0


def test_visitors_by_local_day(spark):
    events = spark.createDataFrame([("a", "S", 0), ("a", "S", 1), ("b", "S", 86_399), ("a", "S", 86_400)], "mobile string, station string, time bigint")
    day = lambda d: dt.date(1970, 1, d)
    assert rows_of(dwell.daily_visitors(events)) == [("S", day(1), 2), ("S", day(2), 1)]
    assert rows_of(dwell.daily_visitors(events, "Asia/Shanghai")) == [("S", day(1), 1), ("S", day(2), 2)]


def test_moves_between_stations(spark):
    events = [("m", t, s, "1") for t, s in enumerate("AABA")] + [("m", 1, "A", "1"), ("m", 2, "C", "0"), ("n", 0, "B", "1")]
    flows = dwell.station_flows(spark.createDataFrame(events, "mobile string, time bigint, station string, flag string"))
    assert rows_of(flows) == [("A", "B", 1, 1), ("B", "A", 1, 1)]


def plays_between(spark, *times):
    rows = [(f"2024-05-{a}", f"2024-05-{b}", i) for i, (a, b) in enumerate(times)]
    return P.timed_plays(spark.createDataFrame(rows, "startPlayTime string, endPlayTime string, line int"), "line")


def test_plays_running_at_the_same_moment(spark):
    day = lambda d: dt.date(2024, 5, d)
    at = lambda *t: dt.datetime(2024, 5, *t)
    plain = plays_between(spark, ("01 10:00:00", "01 11:00:00"), ("01 10:30:00", "01 11:30:00"), ("01 11:00:00", "01 12:00:00"))
    assert rows_of(P.peak_concurrent_plays(plain)) == [(day(1), 2, at(1, 10, 30))]
    night = plays_between(
        spark, ("01 23:00:00", "02 01:00:00"), ("01 23:30:00", "02 00:00:00"), ("02 00:30:00", "02 00:40:00"), ("03 23:00:00", "04 00:10:00"),
        ("05 10:00:00", "05 10:00:00"), ("05 10:00:00", "06 10:00:01"), ("05 25:00:00", "06 10:00:01"))
    assert rows_of(P.peak_concurrent_plays(night)) == [
        (day(1), 2, at(1, 23, 30)), (day(2), 2, at(2, 0, 30)), (day(3), 1, at(3, 23)), (day(4), 1, at(4, 0))]


def test_plays_with_short_breaks_are_one_session(spark):
    plays = plays_between(spark, ("01 10:00:00", "01 11:00:00"), ("01 10:10:00", "01 10:20:00"), ("01 11:30:00", "01 12:00:00"), ("01 12:31:00", "01 12:40:00"))
    at = lambda *t: dt.datetime(2024, 5, 1, *t)
    found = P.viewing_sessions(plays.withColumns({"mac": F.lit("a"), "mediaId": F.col("line") % 2}))
    assert rows_of(found) == [("a", at(10), at(12), 3, 2, 5400), ("a", at(12, 31), at(12, 40), 1, 1, 540)]


def test_forecast_beats_last_week_and_ignores_later_plays(spark):
    table = playback.viewing_forecast(spark, data_dir("sf0.01"))
    rows = {(r.region, r.hour): r for r in table.collect()}
    plays = playback._distinct_plays(spark, data_dir("sf0.01")).dropDuplicates(["line"])
    hourly = {(r.region, r.hour): r["count"] for r in plays.groupBy("region", F.substring("startPlayTime", 1, 13).alias("hour")).count().collect()}
    week_ago = lambda r: hourly.get((r.region, f"{r.hour - dt.timedelta(7):%Y-%m-%d %H}"), 0)
    assert sum((r.forecast - r.plays) ** 2 for r in rows.values()) < sum((week_ago(r) - r.plays) ** 2 for r in rows.values())
    # Made up: one play a week before the forecast and a burst after its first day.
    at = lambda *t: dt.datetime(2024, 5, *t)
    few = spark.createDataFrame([("r", at(8, 5), 1), ("r", at(16, 5), 9), ("new", at(16, 5), 9)], "region string, start timestamp_ntz, times bigint")
    found = {r.hour: (r.plays, r.forecast) for r in P.viewing_forecast(few, F.lit(dt.date(2024, 5, 14))).collect()}
    assert len(found) == 168 and found[at(15, 5)] == (0, 1) and found[at(16, 5)] == (9, 0) and found[at(17, 5)] == (None, 0)


def test_days_without_most_boxes_are_outages(spark):
    # Made-up hotels: "big" loses two of four boxes' power on day 4 and all on day 5, "small" has too few boxes to judge.
    boxes = [("big", f"b{i}") for i in range(4)] + [("small", "s0")]
    on = {1: 4, 2: 4, 3: 3, 4: 1, 5: 0}
    log = [(f"b{i}", f"2024050{d}") for d, n in on.items() for i in range(n)] + [("other", f"2024050{d}") for d in on] * 2
    registry, launch = spark.createDataFrame(boxes, "customerId string, mac string"), spark.createDataFrame(log, "mac string, date string")
    assert rows_of(U.hotel_outages(registry, launch, days=2)) == [("big", "20240504", 1, 3.5)]
    assert rows_of(U.hotel_outages(registry, launch, days=3)) == [("big", "20240504", 1, 4.0), ("big", "20240505", 0, 3.0)]


def test_titles_of_the_same_viewers(spark):
    # Made up: titles 1 and 2 share two of three viewers; the second day of a box is another viewer.
    seen = [("a", 1), ("a", 2), ("a", 2), ("b", 1), ("b", 2), ("c", 1), ("c", 3)]
    rows = [(m, "2024-05-01 10:00:00", t) for m, t in seen] + [("a", "2024-05-02 10:00:00", 3)]
    found = P.also_watched(spark.createDataFrame(rows, "mac string, startPlayTime string, mediaId int"), n=1)
    assert rows_of(found) == [(1, 2, 2, 2 / 3, 1), (2, 1, 2, 2 / 3, 1), (3, 1, 1, 1 / 4, 1)]


def test_each_registry_problem_is_found(spark):
    # Made-up addresses and hotels.
    registry = [("1", "h1", "AA:AA:AA:AA:AA:AA"), ("2", "h2", "aaaaaaaaaaaa"), ("3", "h1", None), ("4", "h1", "xyz"), ("5", "h3", "bbbbbbbbbbbb"), ("5", "h3", "bbbbbbbbbbbb")]
    log = [("AAAAAAAAAAAA",), ("BBBBBBBBBBBB",), ("cccccccccccc",), ("CCCCCCCCCCCC",), ("junk",)]
    found = registry_audit(spark.createDataFrame(registry, "id string, customerId string, mac string"), spark.createDataFrame(log, "mac string"))
    assert rows_of(found) == [
        ("bad_address", "3", ["h1"]), ("bad_address", "4", ["h1"]), ("missed", "BBBBBBBBBBBB", ["h3"]),
        ("several_hotels", "AAAAAAAAAAAA", ["h1", "h2"]), ("unregistered", "CCCCCCCCCCCC", [])]
