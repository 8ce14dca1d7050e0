"""The hourly build: history snapshot, every mart, then every data-quality check.

State lives in one folder on shared storage: the clip history, the incremental
metrics and lifecycle tables and the fully rebuilt marts. Each step is
idempotent, so a build stopped at any point is simply started again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shortsight.plans import channels, checks, comments, gains, metrics, videos, youtube
from shortsight.operators.state import PartitionedTable
from shortsight.session import storage_root
from shortsight.sources import TABLES, publish, read_source


def default_state_dir(spark: SparkSession, source_dir: str) -> str:
    """A stable state folder per source location, below the storage root."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/shortsight/hourly/{tag}"


def build_marts(raw: Mapping[str, DataFrame], state: str) -> dict[str, DataFrame]:
    """Takes the history snapshot and brings every mart below ``state`` up to date with the raw tables."""
    spark = raw["generated_videos"].sparkSession

    # 1. the clip history snapshot comes first
    videos.history_versions(f"{state}/history", raw["generated_videos"])

    def table(name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        return publish(df, f"{state}/marts/{name}", "table", partition_by)

    # 2. marts; later marts read the written earlier ones
    dim = table("video_dimension", videos.video_dimension(raw["generated_videos"]))
    metrics_table = PartitionedTable(spark, f"{state}/marts/video_daily_metrics", "snapshot_date",
                                     metrics.METRICS_SCHEMA)
    metrics.load_metrics_incrementally(metrics_table, raw["video_snapshots"],
                                       f"{state}/staging/video_daily_metrics", lookback_days=0)
    met = metrics_table.read()
    deltas = table("video_daily_deltas", metrics.daily_deltas(met))
    lifecycle_table = PartitionedTable(spark, f"{state}/marts/video_lifecycle", "snapshot_date",
                                       metrics.LIFECYCLE_SCHEMA)
    metrics.load_lifecycle_incrementally(lifecycle_table, raw["video_snapshots"], raw["generated_videos"],
                                         f"{state}/staging/video_lifecycle", lookback_days=3)
    catalog = videos.published_platform_catalog(dim)
    pds = table("pacific_daily_snapshots", gains.pacific_daily_snapshots(raw["video_snapshots"]))
    observed = table("observed_daily_gains", gains.observed_daily_gains(catalog, pds))
    return {
        "video_dimension": dim,
        "video_daily_metrics": met,
        "video_daily_deltas": deltas,
        "video_lifecycle": lifecycle_table.read(),
        "channel_daily_growth": table(
            "channel_daily_growth",
            channels.order_growth_feed(channels.channel_daily_growth(raw["channel_subscribers"]))),
        "brand_content_type_daily": table(
            "brand_content_type_daily", channels.brand_content_type_daily(raw["yt_content_types"])),
        "youtube_insights_daily": table(
            "youtube_insights_daily",
            youtube.youtube_insights_daily(raw["yt_video_retention"], raw["yt_traffic_sources"], dim)),
        "short_daily_gains": table(
            "short_daily_gains",
            gains.short_daily_gains(catalog, pds, gains.instagram_permalinks(raw["instagram_queue"]),
                                    gains.collection_bounds(raw["video_snapshots"]))),
        "video_performance_summary": table(
            "video_performance_summary",
            youtube.video_performance_summary(raw["generated_videos"], met, raw["yt_traffic_sources"],
                                              raw["yt_video_retention"])),
        "social_comment_feed": table(
            "social_comment_feed", comments.social_comment_feed(raw["social_comments"], dim)),
        "_observed_daily_gains": observed,
    }


def hourly_build(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Runs one build and returns (check_name, failing_rows, passed) per check."""
    raw = {n: read_source(spark, n, source_dir, validate=True) for n in TABLES}
    return check_marts(build_marts(raw, state_dir or default_state_dir(spark, source_dir)), raw)


def check_marts(marts: Mapping[str, DataFrame], raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every check on freshly written marts."""
    return checks.check_report(checks.all_checks(marts, raw["yt_traffic_sources"], raw["yt_video_retention"]))


def run_hourly_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs one build and returns (check_name, failing_rows, passed) per check."""
    return hourly_build(spark, source_dir)
