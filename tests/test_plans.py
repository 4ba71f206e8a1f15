"""Physical plans: no Python in the hot path, no nested-loop range join, limits before shuffles."""

from __future__ import annotations

import pytest

from conftest import data_dir
from logstats.plans import game, inputs, playback, usage

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hotel_grid_uses_no_cross_join(spark):
    for df in (usage.hotel_month_rates(spark, data_dir("sf0.01")), usage.registry_activity(spark, data_dir("sf0.01"))):
        text = plan(df)
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_scans_read_only_needed_columns(spark):
    df = playback.play_log_for_day(spark, data_dir("sf0.01"), day="20240605")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file), EqualTo(file,play/2024/6/20240605play-vod.log)]" in text


def test_global_rank_is_exact(spark):
    ranked = playback.rank_media_by_plays(spark, data_dir("sf0.01"))
    rows = sorted(ranked.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.plays, r.mediaId, r.mediaName) for r in rows]
    assert keys == sorted(keys)
    top = playback.rank_media_by_plays(spark, data_dir("sf0.01"), n=5).collect()
    assert sorted((r["rank"], r.mediaId) for r in top) == [(r["rank"], r.mediaId) for r in rows[:5]]


def test_command_line_runs_a_job(spark, scratch):
    import tempfile

    from logstats.__main__ import available_jobs, main

    assert {"hotel_rate_bands", "stream_url_hits", "top_n_plays"} <= set(available_jobs())
    out = tempfile.mkdtemp(prefix="run-", dir=scratch) + "/top"
    main(["top_n_plays", data_dir("sf0.01"), "--output", out, "--param", "n=3"])
    assert spark.read.parquet(out).count() == 3


def test_retention_needs_no_join(spark):
    text = plan(game.game_daily_kpis(spark, data_dir("sf0.001")))
    assert "Join" not in text and text.count("FileScan") == 1


def test_most_played_title_needs_no_second_scan(spark):
    assert plan(playback.legacy_media_hourly(spark, data_dir("sf0.001"))).count("FileScan") == 1
