"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from jobs_index import job

PLANNED = ["short_daily_gains", "social_comment_feed", "comment_video_match", "video_performance_summary",
           "youtube_insights_daily", "video_daily_deltas", "channel_daily_growth",
           "brand_content_type_daily", "top_gaining_videos_weekly", "comment_daily_activity",
           "source_video_reuse", "cross_platform_views", "counter_corrections"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_no_nested_loops(spark, sf001, name):
    plan = plan_text(job(name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct",
                "SinglePartition"):
        assert bad not in plan, f"{name} plans a {bad}"


def full_plan(spark, df) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return plan_text(df)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = full_plan(spark, job("late_snapshot_rows")(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_date), IsNotNull(effective_at)]" in plan
    assert ("ReadSchema: struct<snapshot_date:date,effective_at:timestamp_ntz,channel_type:string,"
            "video_id:string,views:bigint,brand_id:string>") in plan


def test_transcripts_stay_out_of_the_dimension(spark, sf001):
    from shortsight.plans import videos
    from shortsight.sources import read_source
    plan = full_plan(spark, videos.video_dimension(read_source(spark, "generated_videos", sf001)))
    assert "generated_transcript_full" not in plan and "raw_plan_entry_json" not in plan


def test_top1_is_limited_before_the_shuffle(spark, sf001):
    from shortsight.plans import gains
    from shortsight.sources import read_source
    plan = plan_text(gains.pacific_daily_snapshots(read_source(spark, "video_snapshots", sf001)))
    assert "WindowGroupLimit" in plan


def test_insights_join_reuses_the_aggregation_shuffles(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        from shortsight.plans import youtube
        plan = plan_text(youtube.build_insights(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # one exchange per aggregation and one for the title lookup; the full outer join adds none
    assert plan.count("Exchange hashpartitioning(snapshot_date") == 2


def test_gains_days_are_expanded_after_the_shuffle(spark, sf001):
    from shortsight.plans import gains
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(gains.build_short_daily_gains(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    above, below = plan.split("Generate explode", 1)
    assert "Exchange" not in above and "Exchange" in below
    assert "ShuffledHashJoin" not in plan


def test_lifecycle_reads_youtube_rows_only(spark, sf001):
    from shortsight.plans import metrics
    from shortsight.sources import read_source
    snaps, videos = (read_source(spark, n, sf001) for n in ("video_snapshots", "generated_videos"))
    plan = full_plan(spark, metrics.video_lifecycle(metrics.daily_metrics(snaps), videos))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "video_snapshots" in line]
    assert scans and all("EqualTo(channel_type,youtube)" in line for line in scans)
