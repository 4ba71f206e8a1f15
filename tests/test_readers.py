"""File readers: lines written to a fresh folder and read back through each layout."""

from __future__ import annotations

import tempfile
from pathlib import Path

from logstats.sources import files


def write(folder: str, name: str, lines: list[str]) -> str:
    path = Path(folder) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(ln + "\n" for ln in lines), encoding="utf-8")
    return str(path)


def play_fields(month_or_definition: str, legacy: bool = False) -> str:
    if legacy:
        f = ["m", "v", "vod", "sp", "r", "a", "Title", "col", "ep", "11", "HD", "7", "3", "3600",
             "2024-05-01 10:00:00", "2024-05-01 09:00:00", "1", "60", "0"]
    else:
        f = ["m", "v", "vod", "sp", "r", "a", "7", "Title", "3", "col", "11", "ep", "3600",
             "2024-05-01 10:00:00", "2024-05-01 09:00:00", "60", "1", "0", month_or_definition]
    return "\x01".join(f)


def test_launch_log_with_bad_lines(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    # Made-up log lines, two of them malformed on purpose.
    write(folder, "launch/20240501.log", ["A\x01v\x01s\x01r\x01a\x0120240501", "short\x01line", "B\x01v\x01s\x01r\x01a\x01bad"])
    parsed = files.read_launch_log(spark, f"{folder}/launch/*.log")
    assert [r.mac for r in parsed.rows.collect()] == ["A"]
    assert parsed.rejected.count() == 2
    assert parsed.rows.collect()[0].file.endswith("launch/20240501.log")


def test_play_layouts(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    write(folder, "play/2024/5/20240501play-vod.log", [play_fields("2024050110")])
    write(folder, "legacy/20240501.log", [play_fields("", legacy=True)])
    current = files.read_log_period(spark, f"{folder}/play", "play", "20240501").rows.collect()
    legacy = files.read_play_log_legacy(spark, f"{folder}/legacy").rows.collect()
    assert (current[0].mediaId, current[0].month) == (7, "2024050110")
    assert (legacy[0].mediaId, legacy[0].definition, legacy[0].playTimeLength) == (7, "HD", 60)


def test_period_paths():
    assert files.log_period_path("/logs/play", "play", "20240605") == "/logs/play/2024/6/20240605play-vod.log"
    assert files.log_period_path("/logs/launch/", "launch", "202405") == "/logs/launch/202405.log"


def test_json_lines_dated_by_run_or_file(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    write(folder, "json/20240502launch.log", ['{"mac":"A","ts":1}', '{"MAC":"B"}', '{"mac":null}', '{"mac":'])
    by_run = files.read_launch_json(spark, f"{folder}/json", "20240601")
    by_file = files.read_launch_json_by_file(spark, f"{folder}/json")
    assert [(r.mac, r.date) for r in by_run.rows.collect()] == [("A", "20240601")]
    assert [(r.mac, r.date) for r in by_file.rows.collect()] == [("A", "20240502")]
    assert by_file.rejected.count() == 3


def test_generic_delimited(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    write(folder, "person.txt", ["1,jimi,22", "2,kafka,23", "x,bad,1"])
    parsed = files.read_delimited(spark, f"{folder}/person.txt", ",", [("id", "bigint"), ("name", "string"), ("age", "int")])
    assert sorted((r.id, r.name, r.age) for r in parsed.rows.collect()) == [(1, "jimi", 22), (2, "kafka", 23)]


def test_compacted_launches_read_by_month(spark, scratch):
    from conftest import data_dir
    from logstats.plans import usage

    target = tempfile.mkdtemp(prefix="run-", dir=scratch) + "/launch"
    usage.launch_log_compaction(spark, data_dir("sf0.01"), target)
    june = files.read_launch_parquet(spark, target, ["202406"])
    plan = june._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "202406" in plan
    assert {r.month for r in june.select("month").distinct().collect()} == {"202406"}
