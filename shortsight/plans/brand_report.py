"""The weekly dashboard report per brand, from the tables that other jobs build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.functions.columns import week_start
from shortsight.plans.channels import channel_daily_growth, channel_growth_weekly
from shortsight.plans.comments import social_comment_feed
from shortsight.plans.common import load, write_table
from shortsight.plans.gains import GAIN_METRICS, observed_daily_gains, pacific_daily_snapshots
from shortsight.plans.videos import published_platform_catalog, video_dimension

COUNTS = ["clips_published", *(f"{m}_gained" for m in GAIN_METRICS), "comments_received"]


def brand_weekly_report(catalog: DataFrame, observed: DataFrame, growth: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per brand and Monday week in which anything was published, measured or commented.

    Every source is summed to brand and week before they are put together, so the final grouping sees
    a handful of rows per key, and no source needs a row for the others to count.
    """
    key = ["brand_id", "week_start"]
    published = catalog.select("brand_id", "generated_video_id", "canonical_publish_date").distinct().groupBy(
        "brand_id", week_start("canonical_publish_date").alias("week_start")).agg(
        F.count("*").alias("clips_published"))
    clips = observed.groupBy("brand_id", week_start("metric_date").alias("week_start"), "generated_video_id").agg(
        *[F.sum(f"{m}_gain").alias(f"{m}_gained") for m in GAIN_METRICS])
    # The greatest of (views, -id): most views, lowest id on ties.
    best = F.max(F.when(F.col("views_gained").isNotNull(),
                        F.struct("views_gained", (-F.col("generated_video_id")).alias("id"))))
    gained = clips.groupBy(*key).agg(*[F.coalesce(F.sum(f"{m}_gained"), F.lit(0)).alias(f"{m}_gained")
                                       for m in GAIN_METRICS], best.alias("best"))
    subscribers = growth.groupBy(*key).agg(F.sum("net_change").alias("subscribers_net"))
    comments = feed.where(F.col("comment_published_at").isNotNull()).groupBy(
        "brand_id", week_start(F.to_date("comment_published_at")).alias("week_start")).agg(
        F.count("*").alias("comments_received"))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (published, gained, subscribers, comments))
    return parts.where(F.col("brand_id").isNotNull() & F.col("week_start").isNotNull()).groupBy(*key).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS],
        F.sum("subscribers_net").alias("subscribers_net"), F.max("best").alias("best")).select(
        *key, *COUNTS[:-1], "subscribers_net", "comments_received", (-F.col("best.id")).alias("best_clip_id"),
        F.col("best.views_gained").alias("best_clip_views"))


def run_brand_weekly_report(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Builds the weekly report per brand and replaces its table."""
    videos, snaps, subscribers, comments = load(
        spark, source_dir, "generated_videos", "video_snapshots", "channel_subscribers", "social_comments")
    dimension = video_dimension(videos)
    catalog = published_platform_catalog(dimension)
    report = brand_weekly_report(catalog, observed_daily_gains(catalog, pacific_daily_snapshots(snaps)),
                                 channel_growth_weekly(channel_daily_growth(subscribers)),
                                 social_comment_feed(comments, dimension))
    return write_table(report, "brand_weekly_report", target)
