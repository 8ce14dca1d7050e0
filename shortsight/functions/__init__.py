"""Column expressions, taxonomies and label rules."""

from shortsight.functions.columns import (
    ISO_TIMESTAMP_PATTERN,
    PACIFIC_ZONE,
    add_clip_duration,
    add_engagement,
    add_reporting_date,
    add_surrogate_key,
    first_non_null,
    instagram_views,
    json_number,
    json_span,
    normalize_timestamps,
    pacific_date,
    parse_iso_timestamp,
    resolve_metric,
    round_half_away_tenths,
    safe_ratio,
    surrogate_key,
    tenths_label_value,
    week_start,
)
from shortsight.functions.labels import (
    COMPLETENESS_LABELS,
    CONTENT_TYPES,
    DISCOVERY_LABELS,
    PLATFORMS,
    RETENTION_TIERS,
    TRAFFIC_BUCKETS,
    TRAFFIC_CATEGORIES,
    classify_traffic,
    discovery_label,
    feed_completeness,
    flag_loops,
    retention_tier,
    traffic_category,
)

__all__ = [
    "COMPLETENESS_LABELS", "CONTENT_TYPES", "DISCOVERY_LABELS", "ISO_TIMESTAMP_PATTERN",
    "PACIFIC_ZONE", "PLATFORMS", "RETENTION_TIERS", "TRAFFIC_BUCKETS", "TRAFFIC_CATEGORIES",
    "add_clip_duration", "add_engagement", "add_reporting_date", "add_surrogate_key",
    "classify_traffic", "discovery_label", "feed_completeness",
    "first_non_null", "flag_loops", "instagram_views", "json_number", "json_span",
    "normalize_timestamps", "pacific_date", "parse_iso_timestamp", "resolve_metric",
    "retention_tier", "round_half_away_tenths", "safe_ratio", "surrogate_key",
    "tenths_label_value", "traffic_category", "week_start",
]
