"""Type-2 history, freshness, source validation and streaming restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from builders import frame, rows_of, snapshot, ts, video, write_sources
from shortsight.operators.state import PartitionedTable, scd2_apply
from shortsight.plans import channels, checks, comments, gains, metrics, videos
from shortsight.sources import SchemaMismatch, read_source, validate_source
from shortsight.streaming import jobs
from shortsight.streaming.sinks import KeyedLogSink


def test_history_versions(spark, tmp_path):
    t1, t2 = ts("2024-01-01 00:00:00"), ts("2024-01-02 00:00:00")
    run1 = frame(spark, "generated_videos", [video(1, updated_at=t1, generated_title="a")])
    run2 = frame(spark, "generated_videos", [video(1, updated_at=t2, generated_title="a")])
    run3 = frame(spark, "generated_videos", [video(1, updated_at=t2, generated_title="changed")])
    run4 = frame(spark, "generated_videos", [video(2, updated_at=t2)])
    path = str(tmp_path / "history")
    for run in (run1, run2, run3, run4):
        videos.history_versions(path, run)
    hist = videos.HistoryTable(spark, path, videos.history_schema()).read()
    one = rows_of(hist.where(F.col("id") == 1), ["valid_from"])
    assert [(r["valid_from"], r["valid_to"], r["generated_title"]) for r in one] == [
        (t1, t2, "a"), (t2, None, "a")]
    assert hist.where(F.col("id") == 2).count() == 1


def test_history_batch_equals_one_run_per_time(spark):
    times = [ts(f"2024-01-0{d} 00:00:00") for d in (1, 2, 3)]
    rows = [video(1, updated_at=t, generated_title=str(i)) for i, t in enumerate(times)]
    rows += [video(1, updated_at=None), video(3, updated_at=None)]
    all_at_once = scd2_apply(None, frame(spark, "generated_videos", rows), videos.HISTORY_TRACKED)
    stepwise = None
    for t in times:
        stepwise = scd2_apply(stepwise, frame(spark, "generated_videos", [r for r in rows if r["updated_at"] == t]),
                              videos.HISTORY_TRACKED).cache()
    assert all_at_once.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(all_at_once).count() == 0
    assert all_at_once.where(F.col("id") == 3).count() == 0
    assert all_at_once.where(F.col("valid_to").isNull()).count() == 1


def test_history_rerun_writes_nothing(spark, sf001, tmp_path):
    raw = read_source(spark, "generated_videos", sf001)
    table = videos.history_versions(str(tmp_path / "h"), raw)
    before = table.current_run()
    assert table.apply(raw, videos.HISTORY_TRACKED) is False
    assert table.current_run() == before


def test_history_job_rerun_is_stable(spark, sf001):
    hist = videos.run_video_history(spark, sf001)
    assert hist.groupBy("id", "valid_from").count().where("count > 1").count() == 0
    assert hist.where(F.col("valid_to").isNull()).select("id").distinct().count() == \
        hist.select("id").distinct().count()


def test_freshness_thresholds(spark):
    as_of = dt.datetime(2024, 1, 10, 12, 0, 0)
    snaps = [snapshot("y1", "2024-01-09 12:00:00", 1)]                       # 24 h
    subs = [{"snapshot_date": dt.date(2024, 1, 9), "effective_at": ts("2024-01-09 10:00:00"),
             "channel_type": "youtube", "channel_id": "c"}]                   # 26 h
    traffic = [{"snapshot_date": dt.date(2024, 1, 8), "video_id": "y1", "traffic_source_type": "SHORTS",
                "fetched_at": ts("2024-01-08 11:00:00")}]                     # 49 h
    src = write_sources(spark, {"video_snapshots": snaps, "channel_subscribers": subs,
                                "yt_traffic_sources": traffic})
    out = {r["source_name"]: (r["status"], r["age_hours"])
           for r in rows_of(checks.run_source_freshness(spark, src, as_of))}
    assert out["video_snapshots"] == ("pass", 24.0)
    assert out["channel_subscribers"] == ("warn", 26.0)
    assert out["yt_traffic_sources"] == ("error", 49.0)
    assert out["yt_video_retention"] == ("error", None)


def test_schema_validation_fails_loudly(spark, tmp_path):
    bad = tmp_path / "src"
    spark.createDataFrame([(1, "x")], "id int, brand_id string").write.parquet(str(bad / "instagram_queue.parquet"))
    with pytest.raises(SchemaMismatch):
        validate_source(spark, "instagram_queue", str(bad))
    with pytest.raises(SchemaMismatch):
        read_source(spark, "instagram_queue", str(bad), validate=True)


def test_key_violations_and_profile(spark, odd):
    out = {r["table_name"]: r for r in rows_of(checks.run_source_key_violations(spark, odd))}
    assert set(out) == set(checks.TABLES)
    for r in out.values():
        assert r["repeated_keys"] <= r["repeated_key_rows"] <= r["total_rows"]
        assert r["exact_repeat_rows"] <= r["total_rows"]
    prof = rows_of(checks.run_source_null_profile(spark, odd))
    assert {(r["table_name"], r["column_name"]) for r in prof} == {
        (t, c) for t in checks.TABLES for c in read_source(spark, t, odd).columns}


def split_into_files(spark, source_dir: str, table: str, parts: int) -> list:
    """The rows of ``table`` in ``parts`` groups, to be dropped into a landing folder one by one."""
    df = read_source(spark, table, source_dir).withColumn("_part", F.abs(F.hash(*read_source(
        spark, table, source_dir).columns)) % parts)
    return [df.where(F.col("_part") == i).drop("_part") for i in range(parts)]


@pytest.mark.parametrize("table,run,batch", [
    ("video_snapshots", jobs.snapshot_stream_pacific_latest, "pds"),
    ("social_comments", jobs.comment_stream_latest, "comments"),
    ("yt_content_types", jobs.content_type_stream_upsert, "content"),
    ("video_snapshots", jobs.snapshot_stream_daily_metrics, "metrics"),
    ("yt_traffic_sources", jobs.traffic_stream_upsert, "traffic"),
])
def test_stream_restart_matches_batch(spark, sf001, table, run, batch):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    parts = split_into_files(spark, sf001, table, 3)
    table_dir = f"{landing}/{table}.parquet"

    def start():
        stream = jobs.stream_source(spark, table, landing)
        if batch == "pds":
            sink = KeyedLogSink(f"{work}/sink", ["brand_id", "platform", "platform_video_id", "metric_date"],
                                jobs.PDS_SCHEMA)
            run(stream, sink, f"{work}/ck", compact_every=1)   # compacts after every batch
            return sink.read(spark)
        if batch == "comments":
            sink = KeyedLogSink(f"{work}/sink", ["platform", "comment_id"], read_source(spark, table, sf001).schema)
            run(stream, sink, f"{work}/ck")
            return sink.read(spark)
        if batch == "traffic":
            sink = KeyedLogSink(f"{work}/sink", ["snapshot_date", "video_id", "traffic_source_type"],
                                read_source(spark, table, sf001).schema)
            run(stream, sink, f"{work}/ck")
            return sink.read(spark)
        if batch == "content":
            kept = KeyedLogSink(f"{work}/kept", ["brand_id", "metric_date", "_type"], jobs.KEPT_CONTENT_SCHEMA)
            mart = KeyedLogSink(f"{work}/sink", ["brand_id", "metric_date"], jobs.CONTENT_MART_SCHEMA)
            run(stream, kept, mart, f"{work}/ck")
            return mart.read(spark)
        run(stream, f"{work}/sink", f"{work}/ck")
        return spark.read.schema(metrics.METRICS_SCHEMA).parquet(f"{work}/sink")

    for i, part in enumerate(parts):
        part.write.mode("append").parquet(table_dir)
        result = start()          # each call is a restart from the checkpoint
    start()                       # a restart with nothing new changes nothing
    result = start()
    raw = read_source(spark, table, sf001)
    expected = {
        "pds": lambda: gains.pacific_daily_snapshots(raw),
        "comments": lambda: comments.current_comments(raw).drop("_published"),
        "content": lambda: channels.brand_content_type_daily(raw),
        "metrics": lambda: metrics.daily_metrics(raw),
        "traffic": lambda: raw,
    }[batch]()
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_log_sink_replay_is_idempotent(spark, tmp_path):
    sink = KeyedLogSink(str(tmp_path / "sink"), ["k"], spark.createDataFrame([], "k int, v int").schema)
    sink.write_batch(spark.createDataFrame([(1, 1), (2, 2)], "k int, v int"), 0)
    sink.write_batch(spark.createDataFrame([(1, 5)], "k int, v int"), 1)
    sink.write_batch(spark.createDataFrame([(1, 5)], "k int, v int"), 1)   # replayed batch
    assert sorted(tuple(r) for r in sink.read(spark).collect()) == [(1, 5), (2, 2)]


def test_log_sink_compaction_keeps_the_table(spark, tmp_path):
    sink = KeyedLogSink(str(tmp_path / "sink"), ["k"], spark.createDataFrame([], "k int, v int").schema)
    sink.write_batch(spark.createDataFrame([(1, 1), (2, 2)], "k int, v int"), 0)
    sink.write_batch(spark.createDataFrame([(1, 5)], "k int, v int"), 1)
    assert sink.compact(spark) == 1
    sink.write_batch(spark.createDataFrame([(2, 7), (3, 3)], "k int, v int"), 2)
    assert sorted(tuple(r) for r in sink.read(spark).collect()) == [(1, 5), (2, 7), (3, 3)]
    assert sink.compact(spark) == 2 and sink.compact(spark) == 2
    assert sorted(tuple(r) for r in sink.read(spark).collect()) == [(1, 5), (2, 7), (3, 3)]


def test_stopped_upsert_is_finished_on_the_next_run(spark, tmp_path):
    schema = StructType.fromDDL("d date, k int, v int")
    table = PartitionedTable(spark, str(tmp_path / "table"), "d", schema)
    days = [dt.date(2024, 1, n) for n in (1, 2, 3)]
    staging = str(tmp_path / "staging")
    # The last run staged days 2 and 3 and stopped when it had stored only day 3.
    table.replace(spark.createDataFrame([(days[0], 1, 1), (days[2], 1, 3)], schema))
    spark.createDataFrame([(days[1], 1, 2), (days[2], 1, 3)], schema).write.parquet(staging)
    table.recover(staging)
    assert sorted(tuple(r) for r in table.read().collect()) == [(d, 1, n + 1) for n, d in enumerate(days)]
    assert spark.read.parquet(staging).isEmpty()
    # A table whose full write never ended counts as absent.
    spark.createDataFrame([(days[0], 1, 1)], schema).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("d").parquet(str(tmp_path / "cut"))
    assert PartitionedTable(spark, str(tmp_path / "cut"), "d", schema).read() is None
