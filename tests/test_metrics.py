"""Daily metrics, deltas, lifecycle, incremental loads and their replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import day, frame, rows_of, snapshot, ts, video, write_sources
from shortsight.operators.state import PartitionedTable, incremental_slice, sync_columns, upsert_by_key
from shortsight.plans import metrics


def test_engagement_and_instagram_exposure(spark):
    snaps = [
        snapshot("m1", "2024-01-03 20:00:00", None, 10, 5, channel_type="instagram", impressions=200,
                 shares=3, saved=2, reach=150),
        snapshot("m2", "2024-01-03 20:00:00", 50, 10, 5, channel_type="instagram", shares=None, saved=2),
        snapshot("m3", "2024-01-03 20:00:00", 0, 1, 1, channel_type="instagram", shares=1, saved=1),
        snapshot("y1", "2024-01-03 20:00:00", None, 1, 1, impressions=9, shares=1, saved=1),
    ]
    src = write_sources(spark, {"video_snapshots": snaps})
    out = {r["video_id"]: r for r in rows_of(metrics.run_video_daily_metrics(spark, src))}
    assert (out["m1"]["views"], out["m1"]["engagement_count"], out["m1"]["engagement_rate"]) == (200, 20, 0.1)
    assert out["m2"]["engagement_count"] is None and out["m2"]["engagement_rate"] is None
    assert out["m3"]["engagement_count"] == 4 and out["m3"]["engagement_rate"] is None
    assert out["y1"]["views"] is None   # only Instagram falls back to impressions
    assert metrics.METRIC_COLUMNS == list(out["m1"].keys())


def test_lifecycle_age_without_zone_conversion(spark):
    videos = [video(1, youtube_video_id="y1", planned_publish_at=ts("2024-01-03 02:00:00")),
              video(2, youtube_video_id="y1", planned_publish_at=ts("2024-01-03 02:00:00"),
                    publish_status="failed")]
    snaps = [snapshot("y1", "2024-01-02 12:00:00", 5), snapshot("y1", "2024-01-03 12:00:00", 9),
             snapshot("y1", "2024-01-05 12:00:00", 20)]
    src = write_sources(spark, {"generated_videos": videos, "video_snapshots": snaps})
    out = rows_of(metrics.run_video_lifecycle(spark, src), ["snapshot_date"])
    assert [(r["days_since_publish"], r["daily_views"]) for r in out] == [(0, 4), (2, 11)]


def test_incremental_slice_lookbacks(spark):
    target = frame(spark, "video_snapshots", [{"snapshot_date": day(f"2024-01-{d:02d}"), "channel_type": "youtube",
                                               "video_id": "v"} for d in range(1, 11)])
    source = frame(spark, "video_snapshots", [{"snapshot_date": day(f"2024-01-{d:02d}"), "channel_type": "youtube",
                                               "video_id": "v"} for d in (6, 7, 9, 10, 11)])
    batch0, mark0 = incremental_slice(source, target, "snapshot_date", 0)
    batch3, mark3 = incremental_slice(source, target, "snapshot_date", 3)
    assert sorted(r[0].day for r in batch0.select("snapshot_date").collect()) == [10, 11]
    assert sorted(r[0].day for r in batch3.select("snapshot_date").collect()) == [7, 9, 10, 11]
    assert (mark0, mark3) == (dt.date(2024, 1, 10), dt.date(2024, 1, 7))
    everything, none_mark = incremental_slice(source, None, "snapshot_date", 0)
    assert everything.count() == 5 and none_mark is None


def test_upsert_matches_null_keys_and_is_idempotent(spark):
    schema_rows = [{"snapshot_date": day("2024-01-01"), "brand_id": None, "channel_type": "youtube",
                    "video_id": "v", "views": 1},
                   {"snapshot_date": day("2024-01-02"), "brand_id": "b", "channel_type": "youtube",
                    "video_id": "v", "views": 2}]
    target = frame(spark, "video_snapshots", schema_rows).select("snapshot_date", "brand_id", "channel_type",
                                                                 "video_id", "views")
    batch = target.where(F.col("brand_id").isNull()).withColumn("views", F.lit(5).cast("long"))
    keys = ["snapshot_date", "brand_id", "channel_type", "video_id"]
    once = upsert_by_key(target, batch, keys)
    twice = upsert_by_key(once, batch, keys)
    assert sorted(r["views"] for r in once.collect()) == [2, 5]
    assert sorted(r["views"] for r in twice.collect()) == [2, 5]


def test_sync_columns_adds_drops_and_recasts(spark):
    target = spark.createDataFrame([(1, "x")], "a int, gone string")
    batch = spark.createDataFrame([(1, 2.0)], "a bigint, new double")
    out = sync_columns(target, batch.schema)
    assert out.schema == batch.schema
    assert out.collect()[0].asDict() == {"a": 1, "new": None}


def test_incremental_metrics_equal_full_build_and_replay(spark, sf001):
    inc = metrics.run_video_daily_metrics_incremental(spark, sf001)
    full = metrics.daily_metrics(metrics.load(spark, sf001, "video_snapshots")).where(
        F.col("snapshot_date").isNotNull())
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0
    assert metrics.run_daily_metrics_replay_check(spark, sf001).count() == 0


def test_incremental_rerun_changes_nothing(spark, sf001, tmp_path):
    snaps = metrics.load(spark, sf001, "video_snapshots")
    table = PartitionedTable(spark, str(tmp_path / "t"), "snapshot_date", metrics.METRICS_SCHEMA)
    table.replace(metrics.daily_metrics(snaps.where(F.col("snapshot_date") <= F.lit(dt.date(2026, 1, 31)))))
    metrics.load_metrics_incrementally(table, snaps, str(tmp_path / "s1"))
    first = table.read().cache()
    n = first.count()
    metrics.load_metrics_incrementally(table, snaps, str(tmp_path / "s2"))
    again = table.read()
    assert again.count() == n and again.exceptAll(first).count() == 0


def test_incremental_lifecycle_reloads_three_days(spark, sf001):
    inc = metrics.run_video_lifecycle_incremental(spark, sf001)
    snaps, videos = metrics.load(spark, sf001, "video_snapshots", "generated_videos")
    full = metrics.lifecycle_rows(metrics.daily_deltas(metrics.daily_metrics(snaps)), videos).where(
        F.col("snapshot_date").isNotNull())
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_reports_over_metrics(spark):
    snaps = [snapshot("y1", "2024-01-05 20:00:00", 100, 10, 5, shares=3, saved=2, brand_id="b"),
             snapshot("y2", "2024-01-05 21:00:00", 0, 1, 1, shares=1, saved=1, brand_id="b"),
             {**snapshot("y3", "2024-01-05 20:00:00", 7), "snapshot_date": day("2024-01-02")}]
    src = write_sources(spark, {"video_snapshots": snaps})
    pooled = rows_of(metrics.run_platform_engagement_daily(spark, src))
    assert [(r["row_count"], r["engagement"], r["exposure"], r["pooled_rate"]) for r in pooled
            if r["snapshot_date"] == day("2024-01-05")] == [(2, 24, 100, 0.24)]
    late = rows_of(metrics.run_late_snapshot_rows(spark, src))
    assert [(r["video_id"], r["lag_days"]) for r in late] == [("y3", 3)]


def test_copies_collapse_and_expand(spark):
    from shortsight.operators.series import collapse_copies, expand_copies
    df = spark.createDataFrame([(1, "a")] * 7 + [(2, "b")], "k int, v string")
    out = expand_copies(collapse_copies(df), chunk=3)
    got = sorted((r["k"], r["_copy"]) for r in out.collect())
    assert got == [(1, i) for i in range(1, 8)] + [(2, 1)]


def test_deltas_over_repeated_rows(spark):
    snaps = [snapshot("y1", "2024-01-03 20:00:00", 100)] * 3 + [snapshot("y1", "2024-01-04 20:00:00", 150),
                                                                 snapshot("y1", "2024-01-05 20:00:00", None)] * 2
    src = write_sources(spark, {"video_snapshots": snaps})
    out = rows_of(metrics.run_video_daily_deltas(spark, src), ["snapshot_date", "views"])
    assert sorted((r["snapshot_date"].day, r["views"]) for r in out if r["views"] is not None) == [
        (3, 0), (3, 0), (3, 100), (4, 0), (4, 50)]
    assert sum(1 for r in out if r["views"] is None) == 2


def test_deltas_since_equal_the_full_build(spark, sf001):
    snaps = metrics.load(spark, sf001, "video_snapshots")
    rows = metrics.daily_metrics(snaps)
    start = dt.date(2026, 2, 10)
    full = metrics.daily_deltas(rows).where(F.col("snapshot_date") >= F.lit(start))
    part = metrics.deltas_since(rows, start)
    assert part.count() == full.count()
    assert part.exceptAll(full).count() == 0 and full.exceptAll(part).count() == 0


def test_one_row_per_span_of_days_bridges_a_series(spark):
    from shortsight.operators.series import DAYS_TOGETHER, last_rows
    first = dt.date(2024, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(4 * DAYS_TOGETHER)]
    snaps = frame(spark, "video_snapshots", [
        {"snapshot_date": d, "channel_type": "youtube", "video_id": v, "views": i * i}
        for v in ("a", None) for i, d in enumerate([*days, None])])
    assert last_rows(snaps, ["video_id"], ["snapshot_date", "views"], ["views"]).count() <= 2 * 6
    deltas = metrics.daily_deltas(metrics.daily_metrics(snaps)).where("video_id is null")
    got = [r["views"] for r in deltas.orderBy(F.col("snapshot_date").asc_nulls_last()).collect()]
    assert got == [0, *[2 * i - 1 for i in range(1, len(days) + 1)]]
