"""Declared schemas of the eight raw tables.

Raw tables are read with these schemas and never inferred, so a changed file
fails loudly instead of silently changing every mart built from it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Columns of each raw table in stored order, as (name, Spark type name).
# `timestamp_ntz` holds UTC wall time; `timestamp` is a UTC-adjusted instant (read
# with the session in UTC).
COLUMNS = {
    "generated_videos": [
        ("id", "bigint"),
        ("brand_id", "string"),
        ("source_video_id", "string"),
        ("source_channel_type", "string"),
        ("clip_filename", "string"),
        ("output_filename", "string"),
        ("storage_file_key", "string"),
        ("generation_status", "string"),
        ("publish_status", "string"),
        ("youtube_video_id", "string"),
        ("instagram_media_id", "string"),
        ("facebook_video_id", "string"),
        ("tiktok_video_id", "string"),
        ("planned_publish_at", "timestamp_ntz"),
        ("published_at", "timestamp_ntz"),
        ("plan_run_id", "string"),
        ("raw_plan_entry_json", "string"),
        ("created_at", "timestamp_ntz"),
        ("updated_at", "timestamp_ntz"),
        ("generated_title", "string"),
        ("generated_description", "string"),
        ("generated_excerpt", "string"),
        ("generated_transcript_full", "string"),
        ("youtube_published_at", "timestamp_ntz"),
        ("instagram_published_at", "timestamp_ntz"),
        ("facebook_published_at", "timestamp_ntz"),
        ("tiktok_published_at", "timestamp_ntz"),
        ("primary_publish_platform", "string"),
    ],
    "video_snapshots": [
        ("snapshot_date", "date"),
        ("effective_at", "timestamp_ntz"),
        ("channel_type", "string"),
        ("video_id", "string"),
        ("channel_id", "string"),
        ("channel_name", "string"),
        ("video_title", "string"),
        ("impressions", "bigint"),
        ("views", "bigint"),
        ("comments", "bigint"),
        ("likes", "bigint"),
        ("shares", "bigint"),
        ("reach", "bigint"),
        ("saved", "bigint"),
        ("stats_source", "string"),
        ("brand_id", "string"),
    ],
    "yt_traffic_sources": [
        ("snapshot_date", "date"),
        ("video_id", "string"),
        ("generated_video_id", "bigint"),
        ("owner_user_id", "string"),
        ("brand_id", "string"),
        ("traffic_source_type", "string"),
        ("views", "int"),
        ("fetched_at", "timestamp"),
    ],
    "yt_video_retention": [
        ("snapshot_date", "date"),
        ("video_id", "string"),
        ("generated_video_id", "bigint"),
        ("owner_user_id", "string"),
        ("brand_id", "string"),
        ("views", "int"),
        ("average_view_duration_seconds", "decimal(18,6)"),
        ("average_view_percentage", "decimal(18,6)"),
        ("subscribers_gained", "int"),
        ("fetched_at", "timestamp"),
    ],
    "channel_subscribers": [
        ("snapshot_date", "date"),
        ("effective_at", "timestamp_ntz"),
        ("channel_type", "string"),
        ("channel_id", "string"),
        ("channel_name", "string"),
        ("subscriber_count", "bigint"),
        ("stats_source", "string"),
        ("subscriber_count_exact", "bigint"),
        ("subscribers_gained", "bigint"),
        ("subscribers_lost", "bigint"),
        ("subscribers_net", "bigint"),
        ("subscriber_count_api_rounded", "bigint"),
        ("brand_id", "string"),
    ],
    "yt_content_types": [
        ("brand_id", "string"),
        ("owner_user_id", "string"),
        ("channel_id", "string"),
        ("metric_date", "date"),
        ("creator_content_type", "string"),
        ("views", "bigint"),
        ("fetched_at", "timestamp"),
    ],
    "instagram_queue": [
        ("id", "bigint"),
        ("brand_id", "string"),
        ("instagram_media_id", "string"),
        ("permalink", "string"),
        ("updated_at", "timestamp_ntz"),
    ],
    "social_comments": [
        ("platform", "string"),
        ("comment_id", "string"),
        ("parent_id", "string"),
        ("thread_id", "string"),
        ("video_id", "string"),
        ("instagram_media_id", "string"),
        ("queue_id", "bigint"),
        ("owner_user_id", "string"),
        ("video_title", "string"),
        ("author", "string"),
        ("text", "string"),
        ("status", "string"),
        ("comment_url", "string"),
        ("published_at", "string"),
        ("like_count", "bigint"),
        ("moderation_flagged", "boolean"),
        ("moderation_reason", "string"),
        ("moderation_checked_at", "timestamp_ntz"),
        ("updated_at", "timestamp_ntz"),
    ],
}

# Spark DDL text of each raw table, for readers and error messages.
DDL = {t: ", ".join(f"{n} {ty}" for n, ty in cols) for t, cols in COLUMNS.items()}

TABLES = tuple(DDL)

# Documented grain of each raw table, used by ingestion validation.
GRAIN_KEYS = {
    "generated_videos": ["id"],
    "video_snapshots": ["snapshot_date", "channel_type", "video_id"],
    "channel_subscribers": ["snapshot_date", "channel_type", "channel_id"],
    "yt_traffic_sources": ["snapshot_date", "video_id", "traffic_source_type"],
    "yt_video_retention": ["snapshot_date", "video_id"],
    "yt_content_types": ["metric_date", "channel_id", "creator_content_type"],
    "social_comments": ["platform", "comment_id"],
    "instagram_queue": ["id"],
}

# Load-time column of each source whose freshness is monitored.
LOAD_TIME = {
    "video_snapshots": "effective_at",
    "channel_subscribers": "effective_at",
    "yt_traffic_sources": "fetched_at",
    "yt_video_retention": "fetched_at",
    "yt_content_types": "fetched_at",
}


# Spark types by the type names used in the column lists.
TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "double": DoubleType(), "string": StringType(),
    "boolean": BooleanType(), "date": DateType(), "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(), "decimal(18,6)": DecimalType(18, 6),
}


def struct_of(columns: list[tuple[str, str]]) -> StructType:
    """A nullable StructType from (name, type name) pairs; needs no Spark session."""
    return StructType([StructField(n, TYPES[t], True) for n, t in columns])


def schema_of(table: str) -> StructType:
    """The declared StructType of a raw table."""
    return struct_of(COLUMNS[table])
