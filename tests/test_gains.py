"""Daily gains: the worked example, correction handling and the reconciliation check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import day, rows_of, snapshot, ts, video, write_sources
from shortsight.plans import checks, gains, metrics


def f1_sources(spark):
    """Clip 1 of brand b1 goes live on YouTube as y1 on the 2nd at 20:00 UTC."""
    videos = [video(1, youtube_video_id="y1", youtube_published_at=ts("2024-01-02 20:00:00"),
                    generated_title="clip one")]
    snaps = [
        snapshot("y1", "2024-01-01 20:00:00", 7, 0, 0),      # before publication
        snapshot("y1", "2024-01-02 22:00:00", 80, 8, 1),     # replaced by the next row
        snapshot("y1", "2024-01-03 07:00:00", 100, 10, 1),   # still the 2nd in Pacific time
        snapshot("y1", "2024-01-03 20:00:00", 150, 12, 1),
        snapshot("y1", "2024-01-05 20:00:00", 140, 15, 2),   # gap and correction
        snapshot("y1", "2024-01-06 20:00:00", None, 16, 2),  # one metric missing
        snapshot("y1", "2024-01-07 20:00:00", 145, 16, 3),
        snapshot("y9", "2024-01-08 20:00:00", 1, 0, 0),      # unmapped video extends the spine
    ]
    return write_sources(spark, {"generated_videos": videos, "video_snapshots": snaps})


EXPECTED_F1 = [
    (day("2024-01-02"), 100, 10, 1, "zero_at_publication", "complete", True),
    (day("2024-01-03"), 50, 2, 0, "previous_snapshot", "complete", True),
    (day("2024-01-04"), None, None, None, None, "pending", False),
    (day("2024-01-05"), 0, 3, 1, "previous_snapshot", "partial", True),
    (day("2024-01-06"), None, 1, 0, "previous_snapshot", "pending", True),
    (day("2024-01-07"), 5, 0, 1, "previous_snapshot", "partial", True),
    (day("2024-01-08"), None, None, None, None, "pending", False),
]


def test_worked_example_gains(spark):
    src = f1_sources(spark)
    out = gains.build_short_daily_gains(spark, src)
    got = [(r["metric_date"], r["views_gain"], r["likes_gain"], r["comments_gain"],
            r["baseline_kind"], r["completeness_status"], r["has_snapshot"])
           for r in rows_of(out, ["metric_date"])]
    assert got == EXPECTED_F1
    first = rows_of(out.where(F.col("metric_date") == day("2024-01-02")))[0]
    assert first["lifetime_views"] == 100 and first["canonical_publish_date"] == day("2024-01-02")
    # counters are the observed ones, never carried forward
    assert rows_of(out.where(F.col("metric_date") == day("2024-01-04")))[0]["lifetime_likes"] is None


def test_written_table_matches_build(spark):
    src = f1_sources(spark)
    written = gains.run_short_daily_gains(spark, src)
    assert written.count() == 7
    assert written.columns == gains.GAINS_COLUMNS


def test_reconcile_passes_and_catches_a_changed_gain(spark):
    src = f1_sources(spark)
    videos, snaps = gains.load(spark, src, "generated_videos", "video_snapshots")
    catalog = gains.published_platform_catalog(gains.video_dimension(videos))
    observed = gains.observed_daily_gains(catalog, gains.pacific_daily_snapshots(snaps))
    long = gains.gains_metric_long(observed)
    assert checks.gains_reconcile_check(long).count() == 0
    tampered = long.withColumn(
        "gain", F.when((F.col("metric") == "views") & (F.col("metric_date") == day("2024-01-03")),
                       F.lit(51)).otherwise(F.col("gain")))
    bad = rows_of(checks.gains_reconcile_check(tampered))
    assert len(bad) == 1 and bad[0]["metric_date"] == day("2024-01-03")
    assert checks.gains_nonnegative_check(observed).count() == 0
    assert checks.gains_unique_check(observed).count() == 0


def test_gains_differ_from_signed_deltas(spark):
    """Views 100, 150, 140, NULL, 145: deltas are signed row differences, gains are
    floored and measured against the previous observation."""
    values = [100, 150, 140, None, 145]
    snaps = [snapshot("y1", f"2024-01-0{i + 3} 20:00:00", v) for i, v in enumerate(values)]
    videos = [video(1, youtube_video_id="y1", youtube_published_at=ts("2024-01-02 20:00:00"))]
    src = write_sources(spark, {"generated_videos": videos, "video_snapshots": snaps})
    deltas = rows_of(metrics.run_video_daily_deltas(spark, src), ["snapshot_date"])
    assert [r["views"] for r in deltas] == [100, 50, -10, None, None]
    obs = rows_of(gains.run_observed_daily_gains(spark, src), ["metric_date"])
    assert [r["views_gain"] for r in obs] == [100, 50, 0, None, 5]


def test_no_rows_without_bound_or_after_it(spark):
    videos = [video(1, youtube_video_id="y1", youtube_published_at=ts("2024-01-10 20:00:00")),
              video(2, facebook_video_id="f2", facebook_published_at=ts("2024-01-02 20:00:00"))]
    snaps = [snapshot("y1", "2024-01-05 20:00:00", 5)]   # bound before publication; no facebook rows
    src = write_sources(spark, {"generated_videos": videos, "video_snapshots": snaps})
    assert gains.build_short_daily_gains(spark, src).count() == 0


def test_permalink_on_every_platform_row(spark):
    videos = [video(1, youtube_video_id="y1", youtube_published_at=ts("2024-01-02 20:00:00"),
                    instagram_media_id="m1", instagram_published_at=ts("2024-01-02 21:00:00"))]
    snaps = [snapshot("y1", "2024-01-03 20:00:00", 5),
             snapshot("m1", "2024-01-03 20:00:00", None, channel_type="instagram", impressions=9)]
    queue = [{"id": 1, "brand_id": "b1", "instagram_media_id": "m1", "permalink": "old",
              "updated_at": ts("2024-01-02 00:00:00")},
             {"id": 2, "brand_id": "b1", "instagram_media_id": "m1", "permalink": "new",
              "updated_at": ts("2024-01-02 01:00:00")},
             {"id": 3, "brand_id": "b1", "instagram_media_id": None, "permalink": "none",
              "updated_at": ts("2024-01-03 01:00:00")}]
    src = write_sources(spark, {"generated_videos": videos, "video_snapshots": snaps,
                                "instagram_queue": queue})
    out = rows_of(gains.build_short_daily_gains(spark, src))
    assert {r["platform"] for r in out} == {"youtube", "instagram"}
    assert {r["instagram_permalink"] for r in out} == {"new"}
    insta = [r for r in out if r["platform"] == "instagram" and r["has_snapshot"]]
    assert insta[0]["lifetime_views"] == 9   # Instagram views fall back to impressions


def test_pacific_day_across_daylight_saving(spark):
    """Pacific days on both sides of the 2025 and 2026 clock changes: UTC-7 before
    2 November 2025 09:00 UTC and after 8 March 2026 10:00 UTC, UTC-8 between."""
    snaps = [snapshot("a", "2025-11-02 06:30:00", 1), snapshot("b", "2025-11-03 07:30:00", 1),
             snapshot("c", "2026-03-09 07:30:00", 1), snapshot("d", "2026-03-08 06:59:00", 1)]
    src = write_sources(spark, {"video_snapshots": snaps})
    got = {r["platform_video_id"]: r["metric_date"]
           for r in rows_of(gains.run_pacific_daily_snapshots(spark, src))}
    assert got == {"a": day("2025-11-01"), "b": day("2025-11-02"), "c": day("2026-03-09"),
                   "d": day("2026-03-07")}


def test_latest_collection_of_a_day_wins_and_null_snapshot_date_first(spark):
    snaps = [snapshot("y1", "2024-01-03 20:00:00", 10), snapshot("y1", "2024-01-03 21:00:00", 12),
             {**snapshot("y1", "2024-01-03 21:00:00", 11), "snapshot_date": None},
             {**snapshot("y1", "2024-01-04 20:00:00", 5), "effective_at": None,
              "snapshot_date": day("2024-01-09")}]
    src = write_sources(spark, {"video_snapshots": snaps})
    got = {r["metric_date"]: r["lifetime_views"] for r in rows_of(gains.run_pacific_daily_snapshots(spark, src))}
    # NULL snapshot_date ranks first among rows with the same effective_at
    assert got == {day("2024-01-03"): 11, day("2024-01-09"): 5}


def test_dense_reports(spark):
    src = f1_sources(spark)
    gap = rows_of(gains.run_snapshot_gap_report(spark, src))[0]
    assert (gap["spine_days"], gap["snapshot_days"], gap["missing_days"]) == (7, 5, 2)
    assert (gap["pending_days"], gap["partial_days"], gap["complete_days"]) == (3, 2, 2)
    assert gap["last_snapshot_date"] == day("2024-01-07")
    filled = rows_of(gains.run_forward_filled_lifetimes(spark, src), ["metric_date"])
    assert [r["filled_views"] for r in filled] == [100, 150, 150, 140, 140, 145, 145]
    assert [r["carried"] for r in filled] == [False, False, True, False, True, False, True]
    roll = rows_of(gains.run_brand_daily_gains_rollup(spark, src), ["metric_date"])
    assert [r["views_gained"] for r in roll] == [100, 50, 0, 0, 0, 5, 0]
    top = rows_of(gains.run_top_gaining_videos_weekly(spark, src), ["week_start"])
    assert [(r["week_start"], r["views_gained"]) for r in top] == [
        (dt.date(2024, 1, 1), 155), (dt.date(2024, 1, 8), 0)]
    corr = rows_of(gains.run_counter_corrections(spark, src))
    assert [(r["metric"], r["value"], r["previous_value"], r["drop_amount"]) for r in corr] == [
        ("views", 140, 150, 10)]
    unmapped = rows_of(gains.run_unmapped_series_report(spark, src))
    assert [(r["platform_video_id"], r["days"], r["last_views"]) for r in unmapped] == [("y9", 1, 1)]
