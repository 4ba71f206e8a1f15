"""Hand-built inputs for the non-obvious rules of the statistics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from logstats.functions.text import tokens
from logstats.operators import dwell as D
from logstats.operators import kpi as K
from logstats.operators import playback as P
from logstats.operators import usage as U
from logstats.sources.delimited import LAUNCH, PLAY, parse_delimited

LAUNCH_SCHEMA = "mac string, date string"
REGISTRY_SCHEMA = (
    "id string, provinceId string, cityId string, countyId string, areaCode string, "
    "customerId string, customerName string, mac string, status int"
)


def launches(spark, rows):
    return spark.createDataFrame(rows, LAUNCH_SCHEMA)


def registry(spark, rows):
    """rows: (id, customerId, mac)"""
    full = [(i, "p", "c", "k", "a", cid, f"Hotel {cid}", mac, 1) for i, cid, mac in rows]
    return spark.createDataFrame(full, REGISTRY_SCHEMA)


def month_days(n: int, month: str = "202405") -> list[str]:
    return [f"{month}{d:02d}" for d in range(1, n + 1)]


def test_repeated_boots_count_once(spark):
    df = launches(spark, [("A", "20240501")] * 3)
    row = U.device_month_rates(df).collect()[0]
    assert row.powerOnDayNum == 1 and row.powerOnRate == 1.0


def test_rate_uses_observed_days(spark):
    df = launches(spark, [("A", "20240501"), ("B", "20240501"), ("B", "20240502")])
    rates = {r.mac: r.powerOnRate for r in U.device_month_rates(df).collect()}
    assert rates == {"A": 0.5, "B": 1.0}


def test_band_edges(spark):
    days = month_days(10)
    rows = [("X", d) for d in days] + [(m, d) for m, n in (("A", 2), ("B", 3), ("C", 5), ("D", 6)) for d in days[:n]]
    rates = U.device_month_rates(launches(spark, rows))
    reg = registry(spark, [(str(i), "H", m) for i, m in enumerate("XABCD")])
    bands = U.device_rate_bands(rates, reg).collect()[0]
    assert (bands.total, bands.zero, bands.three, bands.six, bands.one) == (5, 0, 1, 2, 2)


def test_unregistered_boxes_make_zero_negative(spark):
    df = launches(spark, [("A", "20240501"), ("B", "20240501"), ("C", "20240501")])
    reg = registry(spark, [("1", "H", "A")])
    bands = U.device_rate_bands(U.device_month_rates(df), reg).collect()[0]
    assert (bands.total, bands.zero) == (1, -2)


def test_registry_total_counts_null_once(spark):
    reg = registry(spark, [("1", "H", "AA:BB"), ("2", "H", "AABB"), ("3", "H", None), ("4", "H", None)])
    assert U.registry_totals(reg).collect()[0].devices == 2


def test_hotel_rate_divides_by_thirty(spark):
    df = launches(spark, [("A", d) for d in month_days(31)])
    reg = registry(spark, [("1", "H", "A")])
    rates = U.hotel_month_rates(reg, U.device_month_rates(df), U.months_present(df)).collect()
    assert rates[0].hotelMonthRate == 1.03


def test_barely_active_hotel_rounds_into_zero(spark):
    df = launches(spark, [("A", "20240501"), ("Z", "20240502")])
    reg = registry(spark, [(str(i), "H", m) for i, m in enumerate("ABCDEFG")] + [("9", "Q", "Z")])
    months = U.months_present(df)
    rate = [r for r in U.hotel_month_rates(reg, U.device_month_rates(df), months).collect() if r.customerId == "H"][0]
    assert (rate.macNum, rate.dayNum, rate.hotelMonthRate) == (7, 1, 0.0)
    bands = U.hotel_rate_bands(reg, U.device_month_rates(df), months).collect()[0]
    assert (bands.total, bands.zero, bands.three, bands.six, bands.one) == (2, 1, 1, 0, 0)


def test_duplicate_registry_row_counts_twice(spark):
    df = launches(spark, [("A", d) for d in month_days(30)])
    reg = registry(spark, [("1", "H", "A"), ("1", "H", "A"), ("2", "H", "B")])
    r = U.hotel_month_rates(reg, U.device_month_rates(df), U.months_present(df)).collect()[0]
    assert (r.macNum, r.dayNum, r.hotelMonthRate) == (3, 60, 0.67)


@pytest.mark.parametrize("boxes,days,expected", [(4, 69, 0.58), (20, 51, 0.08)])
def test_hotel_rate_rounding(spark, boxes, days, expected):
    rows, left = [], days
    for b in range(boxes):
        n = min(left, 30)
        rows += [(f"M{b}", d) for d in month_days(30)[:n]]
        left -= n
    rows += [("OTHER", d) for d in month_days(30)]
    df = launches(spark, rows)
    reg = registry(spark, [(str(b), "H", f"M{b}") for b in range(boxes)])
    r = U.hotel_month_rates(reg, U.device_month_rates(df), U.months_present(df)).collect()
    assert [x.hotelMonthRate for x in r if x.customerId == "H"] == [expected]


def test_two_months(spark):
    rows = [("A", d) for d in month_days(30, "202406")] + [("A", d) for d in month_days(31, "202405")]
    df = launches(spark, rows)
    whole = sorted((r.month, r.powerOnRate) for r in U.device_month_rates(df, per_month=False).collect())
    assert whole == [("202405", 0.508), ("202406", 0.492)]
    own = sorted((r.month, r.powerOnRate) for r in U.device_month_rates(df, per_month=True).collect())
    assert own == [("202405", 1.0), ("202406", 1.0)]


def play_line(media_id="7", name="T", month="2024050110", end="2024-05-01 10:00:00", start="2024-05-01 09:00:00"):
    fields = ["m", "v", "vod", "sp", "r", "a", media_id, name, "1", "c", "2", "e", "3", end, start, "60", "0", "1", month]
    return "\x01".join(fields)


def test_short_report_time_gives_empty_hour(spark):
    lines = spark.createDataFrame([(play_line(month="20190116"),)], "value string")
    rows = parse_delimited(lines, PLAY).rows
    assert [r.hour for r in P.hourly_plays(rows, 7, "month").collect()] == [""]


def test_title_with_separator_characters_is_kept_whole(spark):
    lines = spark.createDataFrame([(play_line(name="a,b]"),)], "value string")
    rows = parse_delimited(lines, PLAY).rows
    row = P.hourly_plays(rows, 7, "month").collect()[0]
    assert row.mediaName == "a,b]"


def test_integer_fields_must_fit(spark):
    lines = spark.createDataFrame(
        [(play_line(media_id="2147483647"),), (play_line(media_id="2147483648"),), (play_line(media_id="-2147483648"),),
         (play_line(media_id=" 7"),), (play_line(media_id="007"),)],
        "value string",
    )
    parsed = parse_delimited(lines, PLAY)
    assert sorted(r.mediaId for r in parsed.rows.collect()) == [-2147483648, 7, 2147483647]
    assert parsed.rejected.count() == 2


def test_launch_layout_edges(spark):
    # Made-up lines: trailing empty field, extra field, short line and a bad date.
    lines = spark.createDataFrame(
        [("A\x01v\x01s\x01r\x01a\x0120240501",), ("A\x01v\x01s\x01r\x01a\x0120240501\x01",),
         ("A\x01v\x01s\x01r\x0120240501",), ("A\x01v\x01s\x01r\x01a\x012024051",), ("",)],
        "value string",
    )
    parsed = parse_delimited(lines, LAUNCH)
    assert parsed.rows.count() == 2 and parsed.rejected.count() == 3
    with pytest.raises(Exception):
        parse_delimited(lines, LAUNCH, on_error="fail").rows.collect()


def test_unmatched_enter_shifts_dwell(spark):
    log = spark.createDataFrame(
        [("m", 100, "s", "1"), ("m", 160, "s", "0"), ("m", 200, "s", "1")],
        "mobile string, time bigint, station string, flag string",
    )
    assert D.dwell_time(log).collect()[0].dwell == -140


def test_unknown_station_takes_no_slot_when_joined_first(spark):
    log = spark.createDataFrame(
        [("m", 0, "U", "1"), ("m", 1000, "U", "0"), ("m", 0, "S1", "1"), ("m", 10, "S1", "0"),
         ("m", 0, "S2", "1"), ("m", 5, "S2", "0")],
        "mobile string, time bigint, station string, flag string",
    )
    stations = spark.createDataFrame([("S1", "1", "2"), ("S2", "3", "4")], "station string, lon string, lat string")
    dwell = D.dwell_time(log)
    assert [r.station for r in D.rank_stations(dwell, 2).orderBy("rank").collect()] == ["U", "S1"]
    assert [r.station for r in D.top_located_stations(dwell, stations, 2).orderBy("rank").collect()] == ["S1", "S2"]


def events(spark, rows):
    return spark.createDataFrame(
        [(t, dt.datetime.fromisoformat(ts), a) for t, ts, a in rows],
        "event_type string, event_time timestamp_ntz, account string",
    )


def test_retention_counts_repeated_registrations(spark):
    ev = events(spark, [
        ("1", "2024-05-01 10:00:00", "a"), ("1", "2024-05-01 11:00:00", "a"), ("1", "2024-05-01 12:00:00", "b"),
        ("2", "2024-05-02 09:00:00", "a"), ("2", "2024-05-02 10:00:00", "a"),
    ])
    row = [r for r in K.retention(ev, 1).collect() if r.day == dt.date(2024, 5, 2)][0]
    assert (row.cohort, row.returned, row.rate) == (3, 2, pytest.approx(2 / 3))


def test_event_at_midnight_belongs_to_its_own_day(spark):
    ev = events(spark, [("1", "2024-05-01 23:59:59", "a"), ("1", "2024-05-02 00:00:00", "b")])
    got = {r.day: r.new_users for r in K.daily_new_users(ev).collect()}
    assert got == {dt.date(2024, 5, 1): 1, dt.date(2024, 5, 2): 1}


def test_half_open_window(spark):
    ev = events(spark, [("1", "2024-05-01 00:00:00", "a"), ("1", "2024-05-02 00:00:00", "b"), ("2", "2024-05-01 05:00:00", "c")])
    got = K.filter_type_and_time(ev, ["1"], "2024-05-01 00:00:00", "2024-05-02 00:00:00").collect()
    assert [r.account for r in got] == ["a"]


@pytest.mark.parametrize("line,expected", [
    ("a  b  ", ["a", "", "b"]), ("", [""]), ("  ", []), (" a", ["", "a"]), ("a\t b", ["a\t", "b"]), (None, None),
])
def test_tokens_follow_single_space_split(spark, line, expected):
    df = spark.createDataFrame([(line,)], "v string")
    assert df.select(tokens("v").alias("t")).collect()[0].t == expected


def test_hotel_names_written_two_ways(spark):
    df = launches(spark, [("A", "20240501")])
    reg = spark.createDataFrame(
        [("1", "p", "c", "k", "a", "H", "Inn", "A", 1), ("2", "p", "c", "k", "a", "H", "Inn ", "B", 1),
         ("3", "p", "c", "k", "a", "H", None, "C", 1)],
        REGISTRY_SCHEMA,
    )
    rates = U.hotel_month_rates(reg, U.device_month_rates(df), U.months_present(df))
    names = sorted((r.customerName or "<null>") for r in U.hotel_rates_with_names(rates, reg).collect())
    assert names == ["<null>", "Inn", "Inn "]


def test_band_shares_handle_empty_registry(spark):
    bands = spark.createDataFrame([("202405", 0, -2, 1, 1, 0)], "month string, total long, zero long, three long, six long, one long")
    rows = U.band_shares(bands).orderBy("ordinal").collect()
    assert [r.band for r in rows] == ["total", "zero", "three", "six", "one"]
    assert all(r.percentage is None for r in rows)


def test_selected_hosts_match_the_full_ranking(spark):
    from conftest import data_dir
    from logstats.plans import traffic

    root = data_dir("sf0.01")
    hosts = [r.host for r in traffic.busiest_hosts(traffic.url_hits(spark, root), 3).collect()] + ["no-such-host.test"]
    chosen = traffic.selected_hosts_top_urls(spark, root, hosts=hosts)
    full = traffic.host_top_urls(spark, root).where(F.col("host").isin(hosts))
    assert sorted(map(tuple, chosen.collect())) == sorted(map(tuple, full.collect()))
    assert chosen.select("host").distinct().count() == 3


def test_day_bitmaps_cover_every_two_digit_day(spark):
    df = launches(spark, [("A", "20240500"), ("A", "20240599"), ("B", "20240599"), ("B", "20240563"), ("B", "20240564")])
    got = {r.mac: (r.powerOnDayNum, r.observedDays) for r in U.device_month_rates(df).collect()}
    assert got == {"A": (2, 4), "B": (3, 4)}


def test_top_n_of_filtered_rows(spark):
    from logstats.operators.relational import top_n

    # Made-up people.
    people = spark.createDataFrame([(1, "jimi", 22), (2, "kafka", 23), (3, "ann", 19)], "id long, name string, age int")
    assert [r.id for r in top_n(people, F.col("age") >= 20, [F.desc("age")], 2).collect()] == [2, 1]
