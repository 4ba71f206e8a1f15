"""Round trips through the writers: files, Parquet, CSV, JDBC and key-value publication."""

from __future__ import annotations

import json
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from logstats.config import local_path
from logstats.plans import playback, text, traffic, usage


def fresh(scratch: str) -> str:
    return tempfile.mkdtemp(prefix="run-", dir=scratch)


def test_compaction_rerun_leaves_identical_data(spark, scratch):
    target = fresh(scratch) + "/launch"
    first = sorted(map(tuple, usage.launch_log_compaction(spark, data_dir("sf0.01"), target).collect()))
    second = sorted(map(tuple, usage.launch_log_compaction(spark, data_dir("sf0.01"), target).collect()))
    assert first == second and len(first) > 0
    months = sorted(p.name for p in Path(local_path(target)).glob("month=*"))
    assert months == ["month=202405", "month=202406"]


def test_compaction_keeps_other_months(spark, scratch):
    target = fresh(scratch) + "/launch"
    spark.createDataFrame([("m", "v", "s", "r", "a", "20230101", "202301")],
                          "mac string, version string, sp string, region string, area string, date string, month string") \
        .write.partitionBy("month").parquet(target)
    rows = usage.launch_log_compaction(spark, data_dir("sf0.001"), target)
    assert rows.where(F.col("month") == "202301").count() == 0
    assert spark.read.parquet(target).where(F.col("month") == 202301).count() == 1


def test_snapshot_refuses_to_overwrite(spark, scratch):
    target = fresh(scratch) + "/registry"
    rows = usage.registry_snapshot(spark, data_dir("sf0.001"), target)
    assert rows.where(F.col("mac").contains(":")).count() == 0
    with pytest.raises(Exception):
        usage.registry_snapshot(spark, data_dir("sf0.001"), target)


def test_csv_export_has_no_header_and_overwrites(spark, scratch):
    target = fresh(scratch) + "/csv"
    for _ in range(2):
        rows = playback.media_hourly_export(spark, data_dir("sf0.01"), target=target)
    lines = [ln for f in Path(local_path(target)).glob("part-*.csv") for ln in f.read_text().splitlines()]
    assert len(lines) == rows.count()
    assert not any(ln.startswith("mediaId") for ln in lines)


def test_word_count_text_lines(spark, scratch):
    target = fresh(scratch) + "/words"
    counts = {r.word: r["count"] for r in text.word_count_batch(spark, data_dir("sf0.001"), target).collect()}
    lines = spark.read.text(target).collect()
    assert len(lines) == len(counts)
    sample = lines[0].value
    assert sample.startswith("(") and sample.endswith(")")


def test_per_host_folders_sorted_by_rank(spark, scratch):
    target = fresh(scratch) + "/hosts"
    top = traffic.host_partitioned_top_urls(spark, data_dir("sf0.01"), target=target)
    folders = list(Path(local_path(target)).glob("host=*"))
    assert len(folders) == top.select("host").distinct().count()
    for folder in folders[:20]:
        ranks = [r["rank"] for r in spark.read.parquet(str(folder)).collect()]
        assert ranks == sorted(ranks)


def test_band_report_folders(spark, scratch):
    target = fresh(scratch) + "/report"
    shares = usage.device_band_report(spark, data_dir("sf0.01"), target=target)
    for month in [r.month for r in shares.select("month").distinct().collect()]:
        lines = [r.value for r in spark.read.text(f"{target}/month={month}").collect()]
        assert lines[0].startswith("total boxes:") and len(lines) == 5


def file_client(folder: str):
    """Factory of key-value clients that record commands as JSON lines (a stand-in store).

    The class is defined here so that Spark's workers receive it by value.
    """

    class FileClient:
        def _log(self, **cmd) -> None:
            with open(os.path.join(folder, f"{os.getpid()}.jsonl"), "a", encoding="utf-8") as f:
                f.write(json.dumps(cmd) + "\n")

        def hset(self, key, field, value):
            self._log(op="hset", key=key, field=field, value=value)

        def set(self, key, value):
            self._log(op="set", key=key, value=value)

        def delete(self, key):
            self._log(op="delete", key=key)

        def replace_list(self, key, items, ttl):
            self._log(op="replace_list", key=key, items=items, ttl=ttl)

    return lambda: FileClient()


def commands(folder: str) -> list[dict]:
    return [json.loads(ln) for f in Path(folder).glob("*.jsonl") for ln in f.read_text(encoding="utf-8").splitlines()]


def test_publish_hash_per_month(spark, scratch):
    folder = local_path(fresh(scratch))
    report = usage.device_power_on_report(spark, data_dir("sf0.01"), client_factory=file_client(folder))
    got = {(c["key"], c["field"]): c["value"] for c in commands(folder)}
    assert got == {("powerOnRate:mac", r.month): r.summary for r in report.collect()}


def test_publish_track_list_in_order_with_expiry(spark, scratch):
    folder = local_path(fresh(scratch))
    hourly = playback.media_hourly_track(spark, data_dir("sf0.01"), client_factory=file_client(folder))
    rows = hourly.collect()
    (cmd,) = commands(folder)
    assert cmd["op"] == "replace_list" and cmd["ttl"] == 604800
    assert cmd["items"] == [r.item for r in rows]


def test_publish_deletes_list_of_title_without_plays(spark, scratch):
    folder = local_path(fresh(scratch))
    hourly = playback.media_hourly_track(spark, data_dir("sf0.01"), media_id=-1, client_factory=file_client(folder))
    assert hourly.count() == 0
    assert commands(folder) == [{"op": "delete", "key": "mediaId:-1"}]


def test_outbox_when_no_client(spark, scratch):
    outbox = fresh(scratch) + "/outbox"
    usage.multi_month_band_publish(spark, data_dir("sf0.01"), outbox=outbox)
    rows = spark.read.parquet(outbox).collect()
    assert len(rows) == 1 and rows[0].key.startswith("powerOnRate:mac:") and rows[0].op == "set"
