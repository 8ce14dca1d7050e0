"""Every check returns a row that breaks its rule, and validation looks at every file."""

from __future__ import annotations

import logging

import pytest
from builders import day, dec, frame, rows_of, snapshot, write_sources
from shortsight.plans import checks, gains, metrics
from shortsight.sources import SchemaMismatch, validate_source


def test_gains_checks_catch_bad_rows(spark, caplog):
    columns = ("brand_id string, generated_video_id bigint, platform string, metric_date date, "
               "views_gain bigint, likes_gain bigint, comments_gain bigint, lifetime_views bigint, "
               "lifetime_likes bigint, lifetime_comments bigint, has_snapshot boolean")
    good = ("b1", 1, "youtube", day("2024-01-01"), 5, 0, None, 5, 0, None, True)
    bad = ("b1", 1, "youtube", day("2024-01-02"), 4, -1, 0, 9, 0, None, True)
    rows = spark.createDataFrame([good, bad], columns)
    assert [r.metric_date for r in checks.gains_nonnegative_check(rows).collect()] == [day("2024-01-02")]
    assert checks.gains_unique_check(rows).count() == 0
    assert checks.gains_unique_check(rows.unionByName(rows.limit(1))).count() == 1
    with caplog.at_level(logging.WARNING, gains.__name__):
        gains.warn_of_bad_gains(rows)
    assert "1 rows with negative gains" in caplog.text and "repeated keys" not in caplog.text


def test_insights_key_check_catches_a_repeated_day(spark):
    rows = spark.createDataFrame([(1, day("2024-01-01"))] * 2 + [(1, day("2024-01-02"))],
                                 "generated_video_id bigint, metric_date date")
    assert [r.metric_date for r in checks.insights_unique_check(rows).collect()] == [day("2024-01-01")]


def test_engagement_rate_check_catches_rates_outside_zero_to_one(spark):
    rows = spark.createDataFrame(
        [(day("2024-01-01"), "b1", "youtube", v, e, 10, e / 10) for v, e in
         (("low", -1), ("zero", 0), ("one", 10), ("high", 11))],
        "snapshot_date date, brand_id string, channel_type string, video_id string, "
        "engagement_count bigint, primary_exposure bigint, engagement_rate double")
    found = checks.engagement_rate_range_check(rows).collect()
    assert sorted(r.video_id for r in found) == ["high", "low"]


def test_content_type_check_catches_repeats_and_negative_views(spark):
    rows = spark.createDataFrame(
        [("twice", day("2024-01-01"), 1, 0, 0)] * 2
        + [("negative", day("2024-01-01"), 1, -1, 0), ("good", day("2024-01-01"), 1, 0, 0)],
        "brand_id string, metric_date date, shorts_views bigint, vod_views bigint, live_views bigint")
    found = checks.content_type_daily_check(rows).collect()
    assert sorted(r.brand_id for r in found) == ["negative", "twice"]


def test_traffic_check_catches_lost_views_and_impossible_shares(spark):
    views = ["algorithm", "search", "external", "channel", "subscriber", "other"]
    shares = ["algorithm_pct", "search_pct", "subscriber_pct"]
    summary = spark.createDataFrame(
        [("good", 5, 5, 0, 0, 0, 0, 50.0, 50.0, 0.0), ("lost", 5, 0, 0, 0, 0, 0, 50.0, 0.0, 0.0),
         ("share", 10, 0, 0, 0, 0, 0, 101.0, 0.0, 0.0)],
        "youtube_video_id string, " + ", ".join([f"{v}_views bigint" for v in views]
                                                + [f"{s} double" for s in shares]))
    traffic = frame(spark, "yt_traffic_sources",
                    [{"video_id": v, "views": 10} for v in ("good", "lost", "share")])
    found = checks.summary_traffic_reconcile_check(summary, traffic).collect()
    assert sorted(r.youtube_video_id for r in found) == ["lost", "share"]


def test_retention_check_recomputes_the_means(spark):
    days = [{"video_id": v, "views": n, "average_view_percentage": dec(pct),
             "average_view_duration_seconds": dec(10)}
            for v in ("good", "bad") for n, pct in ((10, "50.1"), (10, "50.2"), (5, "99"))]
    summary = spark.createDataFrame([("good", 50.2, 10.0), ("bad", 50.1, 10.0)],
                                    "youtube_video_id string, avg_retention_pct double, avg_duration_sec double")
    found = checks.weighted_retention_check(summary, frame(spark, "yt_video_retention", days)).collect()
    assert [(r.youtube_video_id, r.expected_retention_pct) for r in found] == [("bad", 50.2)]


def test_replay_comparison_catches_a_repeated_row(spark):
    once = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    found = metrics.multiset_difference(once.unionByName(once.where("k = 'b'")), once, ["k"], "n", "m")
    assert [tuple(r) for r in found.collect()] == [("b", 2, 1)]


def test_validation_reads_every_part_file(spark, tmp_path):
    table = f"{tmp_path}/instagram_queue.parquet"
    rows = frame(spark, "instagram_queue", [{"id": 1}, {"id": 2}])
    rows.repartition(2).write.parquet(table)
    validate_source(spark, "instagram_queue", str(tmp_path))
    rows.drop("permalink").coalesce(1).write.mode("append").parquet(table)
    with pytest.raises(SchemaMismatch, match="permalink"):
        validate_source(spark, "instagram_queue", str(tmp_path))


def test_only_rows_that_may_repeat_a_key_are_flagged(spark):
    from shortsight.operators.dedup import flag_repeats
    rows = [(i, "single") for i in range(200)] + [(7, "twice"), (7, "twice"), (None, "no id"), (None, "no id")]
    flagged = flag_repeats(spark.createDataFrame(rows, "id int, name string"), ["id", "name"]).where("_repeats")
    assert sorted(r["name"] for r in flagged.collect()) == ["no id", "no id", "twice", "twice"]


def test_key_violations_count_repeats_with_and_without_a_key(spark, tmp_path):
    again = snapshot("v1", "2024-01-03 20:00:00", 5)
    keyless = snapshot(None, "2024-01-03 20:00:00", 5)
    snaps = [again, again, {**again, "views": 6}, keyless, keyless, snapshot("v2", "2024-01-03 20:00:00", 5)]
    src = write_sources(spark, {"video_snapshots": snaps})
    out = {r["table_name"]: r for r in rows_of(checks.source_key_violations(spark, src, str(tmp_path)))}
    assert list(out["video_snapshots"].values()) == ["video_snapshots", 6, 2, 3, 1, 2]
    assert list(out["social_comments"].values()) == ["social_comments", 0, 0, 0, 0, 0]
    assert spark.read.parquet(f"{tmp_path}/video_snapshots").count() == 5
