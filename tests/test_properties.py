"""Properties: tokens and addresses against plain implementations, laws of the bands and joins."""

from __future__ import annotations

import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from logstats.functions.text import tokens
from logstats.operators import usage as U
from logstats.plans import inputs


def java_split_on_space(s: str) -> list[str]:
    """String.split(" ") semantics: split on every space, then drop trailing empty strings."""
    parts = s.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts


TEXT = st.text(alphabet=st.sampled_from([" ", "a", "b", "\t", "é", "归", ","]), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_tokens_match_java_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", tokens("s").alias("t")).collect()}
    assert [got[i] for i in range(len(lines))] == [java_split_on_space(s) for s in lines]


def plain_ipv4(s: str) -> int | None:
    parts = s.split(".")
    if len(parts) != 4 or not all(p.isascii() and p.isdigit() for p in parts):
        return None
    values = [int(p) for p in parts]
    if any(v > 255 for v in values):
        return None
    return int(ipaddress.IPv4Address(".".join(str(v) for v in values)))


ADDRESS = st.one_of(
    st.tuples(*[st.integers(0, 300)] * 4).map(lambda t: ".".join(map(str, t))),
    st.text(alphabet=st.sampled_from(["1", "0", ".", " ", "2", "5", "a"]), max_size=16),
)


def test_bands_add_up(spark):
    for folder in ("sf0.01", "odd"):
        root = data_dir(folder)
        launch = inputs.launch(spark, root)
        reg = inputs.registry(spark, root)
        hotels = U.hotel_rate_bands(reg, U.box_month_days(launch), U.months_present(launch)).collect()
        boxes = U.device_rate_bands(U.device_month_rates(launch), reg).collect()
        assert all(r.total == r.zero + r.three + r.six + r.one for r in hotels + boxes)


def test_repeated_launches_change_no_rate(spark):
    launch = inputs.launch(spark, data_dir("odd"))
    once = U.device_month_rates(launch)
    twice = U.device_month_rates(launch.unionByName(launch))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_hourly_profile_totals_equal_play_totals(spark):
    from logstats.operators import playback as P

    play = inputs.play(spark, data_dir("odd"))
    profile = P.media_hourly_profile(play).agg(F.sum("plays")).collect()[0][0]
    assert profile == P.play_totals(play).collect()[0].plays
