"""Clip metadata: the current version of each clip, its long text, its platform
publications, plan-entry durations, publish delays and type-2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from shortsight.functions.columns import json_span, pacific_date
from shortsight.operators.dedup import latest_per_key
from shortsight.operators.reshape import unpivot_platforms
from shortsight.operators.state import HistoryTable
from shortsight.sources import schema_of
from shortsight.plans.common import load, write_table
from shortsight.session import new_run_folder

DIMENSION_COLUMNS = [
    "generated_video_id", "brand_id", "source_video_id", "publish_status",
    "primary_publish_platform", "youtube_video_id", "instagram_media_id", "facebook_video_id",
    "tiktok_video_id", "planned_publish_at", "published_at", "youtube_published_at",
    "instagram_published_at", "facebook_published_at", "tiktok_published_at",
    "generated_title", "created_at", "updated_at",
]
CONTENT_COLUMNS = [
    "generated_video_id", "generated_title", "generated_description", "generated_excerpt",
    "generated_transcript_full", "created_at", "updated_at",
]
# Clip columns tracked by the type-2 history (platform video ids are not tracked).
HISTORY_TRACKED = [
    "id", "brand_id", "source_video_id", "source_channel_type", "generation_status",
    "publish_status", "planned_publish_at", "published_at", "youtube_published_at",
    "instagram_published_at", "facebook_published_at", "tiktok_published_at",
    "primary_publish_platform", "generated_title", "created_at", "updated_at",
]
PLATFORM_COLUMNS = {
    "youtube": ("youtube_video_id", "youtube_published_at"),
    "instagram": ("instagram_media_id", "instagram_published_at"),
    "facebook": ("facebook_video_id", "facebook_published_at"),
}
CATALOG_COLUMNS = [
    "brand_id", "generated_video_id", "source_video_id", "generated_title", "platform",
    "platform_video_id", "youtube_video_id", "instagram_media_id", "facebook_video_id",
    "platform_published_at", "canonical_published_at", "platform_publish_date",
    "canonical_publish_date",
]


def newest_version() -> list:
    """Newest clip version first: latest updated_at, then created_at, NULLs last."""
    return [F.col("updated_at").desc_nulls_last(), F.col("created_at").desc_nulls_last()]


def current_versions(videos: DataFrame, columns: list[str], extra: list[str] = ()) -> DataFrame:
    """The newest row per clip id (latest updated_at, then created_at, NULLs last).

    Ties break on ``columns`` only, so long text columns that are not requested
    never enter the sort or the shuffle. ``extra`` columns ride along.
    """
    raw_cols = ["id" if c == "generated_video_id" else c for c in columns]
    picked = videos.where(F.col("id").isNotNull()).select(*dict.fromkeys([*raw_cols, *extra]))
    order = newest_version() + [F.col(c).asc_nulls_last() for c in raw_cols if c != "id"]
    latest = latest_per_key(picked, ["id"], order, tiebreak=False)
    return latest.withColumnRenamed("id", "generated_video_id").select(*columns, *extra)


def video_dimension(videos: DataFrame) -> DataFrame:
    """Latest ids, statuses and times per clip; one row per clip id."""
    return current_versions(videos, DIMENSION_COLUMNS)


def video_content(videos: DataFrame) -> DataFrame:
    """Latest title, description, excerpt and full transcript per clip, byte for byte."""
    return current_versions(videos, CONTENT_COLUMNS)


def published_platform_catalog(dimension: DataFrame, extra: list[str] = ()) -> DataFrame:
    """One row per published, branded clip and platform it went live on.

    The canonical time is the earliest of the three platform times whether or not
    that platform has an id; dates are Pacific calendar days. TikTok is excluded.
    """
    published = (dimension.where(F.col("brand_id").isNotNull()
                                 & (F.col("publish_status") == F.lit("published")))
                 .withColumn("canonical_published_at",
                             F.least(*[F.col(t) for _, t in PLATFORM_COLUMNS.values()])))
    keep = ["brand_id", "generated_video_id", "source_video_id", "generated_title",
            "youtube_video_id", "instagram_media_id", "facebook_video_id",
            "canonical_published_at", *extra]
    rows = unpivot_platforms(published, keep, PLATFORM_COLUMNS)
    rows = (rows.withColumn("platform_publish_date", pacific_date("platform_published_at"))
                .withColumn("canonical_publish_date", pacific_date("canonical_published_at")))
    return rows.select(*CATALOG_COLUMNS, *extra)


def clip_durations(videos: DataFrame) -> DataFrame:
    """Clip length in seconds (plan-entry end minus start, rounded half away from zero
    to 0.1) per current clip version; NULL when unreadable."""
    current = current_versions(videos, DIMENSION_COLUMNS, extra=["raw_plan_entry_json"])
    return current.select("generated_video_id",
                          duration_from_plan("raw_plan_entry_json").alias("video_duration_sec"))


def duration_from_plan(json_col: str):
    """Clip length in seconds from the plan entry (see ``json_span``)."""
    return json_span(json_col)


def publish_delay_stats(dimension: DataFrame) -> DataFrame:
    """How many minutes after the planned time each platform publication went live."""
    cat = published_platform_catalog(dimension, extra=["planned_publish_at"])
    delays = (cat.where(F.col("planned_publish_at").isNotNull())
                 .withColumn("delay_minutes",
                             F.timestamp_diff("MICROSECOND", F.col("planned_publish_at"),
                                              F.col("platform_published_at")).cast("double") / 6e7))
    return (delays.groupBy("brand_id", "platform")
                  .agg(F.count(F.lit(1)).alias("publications"),
                       F.avg("delay_minutes").alias("mean_delay_minutes"),
                       F.max("delay_minutes").alias("max_delay_minutes"),
                       F.count(F.when(F.col("delay_minutes") > 60, 1)).alias("late_over_hour")))


def history_schema():
    """Columns of the clip history: version id, tracked clip columns, validity."""
    clip = {f.name: f for f in schema_of("generated_videos").fields}
    return StructType([StructField("version_id", StringType()), *[clip[c] for c in HISTORY_TRACKED],
                       StructField("valid_from", TimestampNTZType()),
                       StructField("valid_to", TimestampNTZType())])


def history_versions(history_path: str, videos: DataFrame) -> HistoryTable:
    """Applies the clip rows to the stored history as one snapshot run."""
    table = HistoryTable(videos.sparkSession, history_path, history_schema())
    table.apply(videos, HISTORY_TRACKED)
    return table


def publish_status_timeline(history: DataFrame) -> DataFrame:
    """The stays of each clip in a publish status: consecutive versions of its history with the same
    status (NULL being one) form one stay. Windows hold the versions of one clip."""
    by_time = Window.partitionBy("id").orderBy("valid_from")
    changed = ~F.col("publish_status").eqNullSafe(F.lag("publish_status").over(by_time))
    first = F.row_number().over(by_time) == 1
    versions = history.select("id", "publish_status", "valid_from", "valid_to",
                              F.when(first | changed, 1).otherwise(0).alias("_new"))
    stays = versions.withColumn("stay_number", F.sum("_new").over(by_time).cast("int")).groupBy(
        "id", "stay_number", "publish_status").agg(
        F.min("valid_from").alias("entered_at"),
        F.max(F.struct("valid_from", "valid_to")).getField("valid_to").alias("left_at"))
    in_order = Window.partitionBy("id").orderBy("stay_number")
    hours = F.timestamp_diff("MICROSECOND", F.col("entered_at"), F.col("left_at")).cast("double") / 3.6e9
    return stays.select(F.col("id").alias("generated_video_id"), "stay_number", "publish_status", "entered_at",
                        "left_at", F.lead("publish_status").over(in_order).alias("next_status"),
                        hours.alias("hours_in_status"))


# ---------------------------------------------------------------- jobs

def run_video_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Builds the clip dimension and replaces its table."""
    videos = load(spark, source_dir, "generated_videos")
    return write_table(video_dimension(videos), "video_dimension", target)


def run_video_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposes the clip content as the view ``video_content``; nothing is written."""
    videos = load(spark, source_dir, "generated_videos")
    video_content(videos).createOrReplaceTempView("video_content")
    return spark.table("video_content")


def run_published_platform_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per published, branded clip and platform it went live on."""
    return published_platform_catalog(video_dimension(load(spark, source_dir, "generated_videos")))


def run_clip_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clip length in seconds per current clip version."""
    return clip_durations(load(spark, source_dir, "generated_videos"))


def run_publish_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many minutes after the planned time each platform publication went live."""
    return publish_delay_stats(video_dimension(load(spark, source_dir, "generated_videos")))


def run_video_history(spark: SparkSession, source_dir: str, history_path: str | None = None,
                      first_run_until: str = "2026-01-01 00:00:00") -> DataFrame:
    """Type-2 clip history, persisted between runs.

    Run 1 snapshots the clip rows updated before ``first_run_until``; run 2 all
    rows; run 3 repeats run 2 and must change nothing. Each run may carry many
    update times per clip and equals replaying them one at a time.
    """
    videos = load(spark, source_dir, "generated_videos")
    path = history_path or new_run_folder(spark, "video_history")
    history_versions(path, videos.where(F.col("updated_at") < F.lit(first_run_until).cast("timestamp_ntz")))
    history_versions(path, videos)
    table = history_versions(path, videos)
    return table.read()


def run_publish_status_timeline(spark: SparkSession, source_dir: str, history_path: str | None = None) -> DataFrame:
    """Each publish status a clip passed through, when it entered and left, and what came next."""
    return publish_status_timeline(run_video_history(spark, source_dir, history_path))
