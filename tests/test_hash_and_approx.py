"""Device hashes of known strings; sketch counts against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from logstats.operators.playback import with_device_hash
from logstats.plans import game, inputs, usage


def test_device_hash_of_known_strings(spark):
    plays = spark.createDataFrame([("", 1), ("abcde", 1), ("é", 1)], "mac string, mediaId int")
    assert [r.mac_hash for r in with_device_hash(plays).collect()] == [142593372, 814637928, 2119106806]


def _within(estimate: int, exact: int) -> bool:
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


def test_approx_monthly_devices(spark):
    root = data_dir("sf0.1")
    approx = {(r.month, r.region): r.active_devices for r in usage.approx_monthly_active_devices(spark, root).collect()}
    launch = usage.U.with_month(inputs.launch(spark, root))
    exact = {(r.month, r.region): r.n for r in launch.groupBy("month", "region").agg(F.count_distinct("mac").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_approx_daily_accounts(spark):
    for folder in ("sf0.1", "odd"):
        root = data_dir(folder)
        approx = {r.day: r.active_users for r in game.approx_daily_active_accounts(spark, root).collect()}
        exact = {r.day: r.active_users for r in game.daily_active_users(spark, root).collect()}
        assert approx.keys() == exact.keys()
        assert all(_within(approx[k], exact[k]) for k in exact)
