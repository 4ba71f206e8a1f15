"""Streams over several batches and restarts give the batch results."""

from __future__ import annotations

import datetime as dt
import tempfile

from logstats.streaming import jobs
from logstats.streaming.sources import from_offsets

SCHEMA = "topic string, msg_partition int, offset bigint, ts timestamp_ntz, key string, value string"
T0 = dt.datetime(2024, 6, 1, 0, 0, 0)


def stage(spark, folder: str, rows: list[tuple]) -> None:
    """Append one file of topic messages to ``folder/topic_messages.parquet`` (made-up messages)."""
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")


def msg(offset: int, value: str | None, seconds: float = 0.0, topic: str = "words", partition: int = 0) -> tuple:
    return (topic, partition, offset, T0 + dt.timedelta(seconds=seconds), None, value)


def test_running_count_survives_restart(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    stage(spark, root, [msg(0, "hello tom"), msg(1, "hello jerry")])
    first = {r.word: r["count"] for r in jobs.stream_running_word_count(spark, root, out, ckpt).collect()}
    assert first == {"hello": 2, "tom": 1, "jerry": 1}
    stage(spark, root, [msg(2, "hello")])
    second = {r.word: r["count"] for r in jobs.stream_running_word_count(spark, root, out, ckpt).collect()}
    assert second == {"hello": 3, "tom": 1, "jerry": 1}


def test_batches_counted_once_over_several_files(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    for i in range(3):
        stage(spark, root, [msg(10 * i + j, f"p{i} line{j}", topic="plays") for j in range(4)])
    got = jobs.stream_play_messages(spark, root, f"{root}/out", f"{root}/ckpt", max_files_per_trigger=1)
    assert got.count() == 12
    assert spark.read.parquet(f"{root}/out").select("batch_id").distinct().count() == 3


def test_sliding_windows(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    base = (dt.datetime(2024, 6, 1) - dt.datetime(1970, 1, 1)).total_seconds()
    offset = base % 10
    rows = [msg(i, "w", seconds=s - offset) for i, s in enumerate((100, 105, 110, 115))]
    stage(spark, root, rows)
    got = {(r.window_start - (T0 - dt.timedelta(seconds=offset))).total_seconds(): r["count"]
           for r in jobs.stream_sliding_word_count(spark, root).collect()}
    assert got == {95.0: 2, 105.0: 3, 115.0: 1}


def test_tumbling_windows_count_late_messages(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    stage(spark, root, [msg(0, "a", 1), msg(1, "a", 7)])
    stage(spark, root, [msg(2, "a", 2)])  # arrives later, belongs to the first window
    got = sorted((r.window_start, r["count"]) for r in jobs.stream_batch_word_count(spark, root).collect())
    assert got == [(T0, 2), (T0 + dt.timedelta(seconds=5), 1)]


def test_window_shares_sum_to_one(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    stage(spark, root, [msg(0, "a b a", 1), msg(1, "c", 12)])
    shares = jobs.stream_window_word_share(spark, root).collect()
    per_window: dict = {}
    for r in shares:
        per_window[r.window_start] = per_window.get(r.window_start, 0) + r.share
    assert all(abs(v - 1) < 1e-12 for v in per_window.values())


def test_message_word_count_from_offsets(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    stage(spark, root, [msg(0, "x"), msg(1, "y"), msg(0, "z", partition=1), msg(1, None, partition=1)])
    got = {r.word: r["count"] for r in jobs.stream_message_word_count(spark, root, starting={0: 1}).collect()}
    assert got == {"y": 1, "z": 1}


def test_key_field(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    stage(spark, root, [("words", 0, 0, T0, "k1 k2", "v"), ("words", 0, 1, T0, None, "v")])
    got = {r.word: r["count"] for r in jobs.stream_message_word_count(spark, root, field="key").collect()}
    assert got == {"k1": 1, "k2": 1}


def test_from_offsets_keeps_unlisted_partitions(spark):
    df = spark.createDataFrame([msg(0, "a"), msg(5, "b", partition=2)], SCHEMA)
    assert from_offsets(df, {0: 1}).count() == 1


def test_kafka_rate_cap():
    from logstats.streaming.sources import max_offsets_per_trigger

    # Five records per second per partition, two-second batches, three partitions.
    assert max_offsets_per_trigger(5, 2, 3) == 30


def test_agent_drop_folder_bodies_are_decoded(spark, scratch):
    from logstats.streaming import runner
    from logstats.streaming.sources import stream_agent_events

    drop = tempfile.mkdtemp(prefix="run-", dir=scratch)
    # Made-up access lines as a log agent would deliver them.
    with open(f"{drop}/a.log", "w", encoding="utf-8") as f:
        f.write("20240501\thttp://h.test/é\n20240501\thttp://h.test/x\n")
    lines = stream_agent_events(spark, drop)
    out = f"{drop}-out"
    runner.run_available(lines, out, f"{drop}-ckpt", mode="append")
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    assert got == ["20240501\thttp://h.test/x", "20240501\thttp://h.test/é"]


def test_watermarked_sliding_counts_and_emit(spark, scratch):
    from logstats.streaming import runner
    from logstats.streaming.sources import stream_table
    from logstats.streaming.words import stream_words, windowed_word_count

    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    stage(spark, root, [msg(0, "a", 100), msg(1, "a", 105), msg(2, "b", 300)])
    words = stream_words(stream_table(spark, f"{root}/topic_messages.parquet"))
    counts = windowed_word_count(words, "15 seconds", "10 seconds", "5 seconds", watermark="1 minute")
    seen: list = []

    def keep(batch, batch_id):
        seen.extend(batch.collect())

    query = runner.emit(counts, keep, f"{root}/ckpt", interval=None, mode="update")
    query.awaitTermination()
    assert {r.word for r in seen} == {"a", "b"}
    assert max(r["count"] for r in seen if r.word == "a") == 2


def test_stream_equals_batch_across_restart(spark, scratch):
    from pyspark.sql import functions as F

    from conftest import data_dir
    from logstats.plans import text
    from logstats.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    topic = read_table(spark, data_dir("sf0.01"), "topic_messages")
    partitions = sorted(r[0] for r in topic.select("msg_partition").distinct().collect())
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    half = len(partitions) // 2
    for i, p in enumerate(partitions):
        topic.where(F.col("msg_partition") == p).coalesce(1).write.mode("append").parquet(f"{root}/topic_messages.parquet")
        if i == half:
            jobs.stream_running_word_count(spark, root, out, ckpt).count()
    streamed = jobs.stream_running_word_count(spark, root, out, ckpt)
    batch = text.word_count_batch(spark, data_dir("sf0.01"), f"{root}/batch-words")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_jobs_take_another_message_stream(spark, scratch):
    from logstats.streaming.sources import stream_table

    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    stage(spark, f"{root}/elsewhere", [msg(0, "x y"), msg(1, "x")])
    messages = stream_table(spark, f"{root}/elsewhere/topic_messages.parquet")
    got = {r.word: r["count"] for r in jobs.stream_running_word_count(spark, root, messages=messages).collect()}
    assert got == {"x": 2, "y": 1}


def stage_plays(spark, root: str, first: int, count: int) -> None:
    """One file with messages of two partitions (made up)."""
    stage(spark, root, [msg(first + i, f"p{p} {first + i}", i, "plays", p) for p in (0, 1) for i in range(count)])


def test_batches_hold_a_limited_number_of_records_of_each_partition(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    run = lambda: jobs.stream_play_messages(spark, root, f"{root}/out", f"{root}/ckpt", records_per_partition=4)
    stage_plays(spark, root, 0, 10)
    assert run().count() == 20
    stage_plays(spark, root, 10, 7)
    found = sorted((r.msg_partition, r.offset, r.value) for r in run().collect())
    assert found == [(p, i, f"p{p} {i}") for p in (0, 1) for i in range(17)]
    emitted = spark.read.parquet(f"{root}/out")
    assert emitted.count() == 34 and max(r["count"] for r in emitted.groupBy("batch_id", "msg_partition").count().collect()) <= 4


def test_totals_are_read_from_the_state(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    for i in range(4):
        stage(spark, root, [msg(i, f"same word{i}")])
        totals = jobs.stream_running_word_count(spark, root, f"{root}/out", f"{root}/ckpt")
    assert {r.word: r["count"] for r in totals.collect()} == {"same": 4, "word0": 1, "word1": 1, "word2": 1, "word3": 1}
    plan = totals._jdf.queryExecution().toString()
    assert f"{root}/out" not in plan and spark.read.parquet(f"{root}/out").count() == 8


def play_line(mac: str) -> str:
    return "\x01".join([mac, "v", "t", "s", "r", "a", "1", "Title", "1", "c", "1", "n", "60", "e", "s", "60", "1", "1", "m"])


def hotel_viewing(spark, root, lines, sizes, **options):
    """Results after staging ``lines`` in files of the given sizes, with a run after each of them."""
    registry = spark.createDataFrame([("h1", "A:A"), ("h1", "AA"), ("h2", "AA"), ("h2", "BB"), ("h3", None)], "customerId string, mac string")
    registry = registry.selectExpr("'i' as id", "'' as provinceId", "'' as cityId", "'' as countyId", "'' as areaCode", "customerId", "'' as customerName", "mac", "1 as status")
    at = 0
    for size in sizes:
        stage(spark, root, [msg(at + i, v, s, "plays") for i, (v, s) in enumerate(lines[at : at + size])])
        at += size
        found = jobs.stream_hotel_viewing(spark, root, f"{root}/out", f"{root}/ckpt", registry=registry, **options)
    return sorted(((r.window_start - T0).seconds // 60, r.customerId or "", r.plays, r.boxes) for r in found.collect())


def test_hotel_viewing_is_the_same_for_any_batches_and_restarts(spark, scratch):
    lines = [(play_line("AA"), 0), (play_line("BB"), 5), ("junk", 6), (play_line("CC"), 700), (play_line("AA"), 1), (None, 2), (play_line("AA"), 599)]
    want = [(0, "h1", 3, 1), (0, "h2", 4, 2), (10, "", 1, 1)]
    for order, sizes, limit in ((lines, [7], 100), (lines[::-1], [3, 4], 2)):
        root = tempfile.mkdtemp(prefix="run-", dir=scratch)
        assert hotel_viewing(spark, root, order, sizes, records_per_partition=limit) == want


def test_a_job_keeps_running_until_stopped(spark, scratch):
    import threading
    import time

    root = tempfile.mkdtemp(prefix="run-", dir=scratch)
    stage_plays(spark, root, 0, 3)
    found = []
    run = lambda: found.extend(jobs.stream_play_messages(spark, root, f"{root}/out", f"{root}/ckpt", every="200 milliseconds").collect())
    thread = threading.Thread(target=run)
    thread.start()

    def arrived(count: int) -> bool:
        try:
            return spark.read.parquet(f"{root}/out").count() >= count
        except Exception:  # the first batch has not been written yet
            return False

    def wait_for(count: int) -> None:
        end = time.monotonic() + 60
        while not arrived(count) and time.monotonic() < end:
            time.sleep(0.3)

    wait_for(6)
    stage_plays(spark, root, 3, 2)  # arrives while the job runs
    wait_for(10)
    for query in spark.streams.active:
        query.stop()
    thread.join(60)
    assert len(found) == 10 and not spark.streams.active
