"""Every job over the small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobs_index import all_job_names, job

# Output keys that must hold one row each, whatever the input repeats.
KEYS = {
    "video_dimension": ["generated_video_id"],
    "video_content": ["generated_video_id"],
    "brand_content_type_daily": ["brand_id", "metric_date"],
    "short_daily_gains": ["metric_date", "brand_id", "generated_video_id", "platform"],
    "observed_daily_gains": ["brand_id", "generated_video_id", "platform", "metric_date"],
    "social_comment_feed": ["platform", "comment_id"],
    "comment_video_match": ["platform", "comment_id"],
    "pacific_daily_snapshots": ["brand_id", "platform", "platform_video_id", "metric_date"],
    "published_platform_catalog": ["generated_video_id", "platform"],
    "collection_bounds": ["brand_id", "platform"],
    "instagram_permalinks": ["brand_id", "instagram_media_id"],
    "traffic_daily_pivot": ["snapshot_date", "video_id"],
    "retention_daily_collapse": ["snapshot_date", "video_id"],
    "video_traffic_mix": ["video_id"],
    "video_weighted_retention": ["video_id"],
    "video_history": ["id", "valid_from"],
    "cross_platform_views": ["generated_video_id"],
    "comment_stream_latest": ["platform", "comment_id"],
    "traffic_stream_upsert": ["snapshot_date", "video_id", "traffic_source_type"],
    "snapshot_stream_pacific_latest": ["brand_id", "platform", "platform_video_id", "metric_date"],
    "content_type_stream_upsert": ["brand_id", "metric_date"],
    "top_gaining_videos_weekly": ["brand_id", "week_start", "position"],
    "comment_thread_depth": ["platform", "comment_id"],
    "hourly_build": ["check_name"],
    "build_changes": ["mart_name"],
    "daily_metrics_repair": ["snapshot_date"],
    "views_forecast": ["generated_video_id", "platform"],
    "clip_age_benchmark": ["generated_video_id", "platform"],
    "clip_cohort_retention": ["brand_id", "publish_week", "days_since_publish"],
    "analytics_refetch_plan": ["brand_id", "feed", "window_start"],
    "retention_by_traffic_source": ["brand_id", "source_category"],
    "publish_status_timeline": ["generated_video_id", "stay_number"],
    "brand_weekly_report": ["brand_id", "week_start"],
}


@pytest.mark.parametrize("name", all_job_names())
def test_job_runs_on_odd_rows(spark, odd, name):
    df = job(name)(spark, odd)
    rows = df.count()
    assert rows >= 0
    keys = KEYS.get(name)
    if keys:
        dup = df.groupBy(*keys).count().where(F.col("count") > 1)
        assert dup.count() == 0, f"{name}: repeated keys {dup.limit(3).collect()}"


def test_gains_never_negative_on_odd_rows(spark, odd):
    df = job("observed_daily_gains")(spark, odd)
    assert df.where((F.col("views_gain") < 0) | (F.col("likes_gain") < 0) | (F.col("comments_gain") < 0)).count() == 0
