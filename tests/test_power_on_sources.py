"""Power-on reports on chosen months, and on logs and registries from other places than the tables."""

from __future__ import annotations

import tempfile

import pytest

from conftest import data_dir
from logstats.plans import inputs, usage
from logstats.sources.files import read_launch_log, read_launch_parquet
from support import rows_of


def _sorted(df):
    return sorted(rows_of(df)[1], key=str)


@pytest.fixture(scope="module")
def stored(spark, scratch):
    """The power-on log stored by month, and its months."""
    target = tempfile.mkdtemp(prefix="run-", dir=scratch) + "/launch"
    months = {r.month for r in usage.launch_log_compaction(spark, data_dir("sf0.01"), target).select("month").distinct().collect()}
    return target, sorted(months)


@pytest.mark.parametrize("report", [usage.device_rate_bands, usage.hotel_rate_bands, usage.hotel_month_rates, usage.registry_activity])
def test_one_month_equals_that_month_of_all(spark, stored, report):
    target, months = stored
    whole = report(spark, data_dir("sf0.01"))
    want = _sorted(whole.where(whole["month"] == months[0]))
    assert want
    assert _sorted(report(spark, data_dir("sf0.01"), months=[months[0]])) == want
    assert _sorted(report(spark, data_dir("sf0.01"), months=int(months[0]), launch=read_launch_parquet(spark, target))) == want


def test_stored_log_is_pruned_to_the_month(spark, stored):
    target, months = stored
    rows = inputs.launch(spark, "", launch=read_launch_parquet(spark, target), months=months[0])
    assert {r.f.split("month=")[1][:6] for r in rows.selectExpr("_metadata.file_path f").distinct().collect()} == {months[0]}
    assert "PartitionFilters: [isnotnull(month" in rows._jdf.queryExecution().executedPlan().toString()


def test_text_log_and_registry_snapshot(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    fields = [("aa", "20240501"), ("aa", "20240502"), ("bb", "20240502"), ("aa", "20240601")]
    with open(f"{folder}/launch.log", "w", encoding="utf-8") as log:
        log.writelines("\x01".join([mac, "v", "sp", "r", "a", date]) + "\n" for mac, date in fields)
    registry = spark.createDataFrame(
        [("1", "h1", "Inn", "aa", "1"), ("2", "h1", "Inn", "cc", "1")], "id string, customerId string, customerName string, mac string, status string")
    registry = registry.selectExpr("*", *[f"'' AS {c}" for c in ("provinceId", "cityId", "countyId", "areaCode")])
    snapshot = usage.registry_snapshot(spark, "", f"{folder}/registry", registry=registry)
    launch = read_launch_log(spark, f"{folder}/launch.log").rows
    found = usage.registry_activity(spark, "", launch=launch, registry=snapshot, months="202405").collect()
    assert sorted((r.month, r.id, r["count"], r.rate) for r in found) == [("202405", "1", 2, 1.0), ("202405", "2", 0, 0.0)]
