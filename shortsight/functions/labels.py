"""Taxonomies and label rules.

Two traffic taxonomies exist and must not be merged: the source *category* of
the scorecard and the daily *bucket* of the insights table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortsight.functions.columns import col_of

# Scorecard categories of YouTube traffic source types; anything else (or NULL) is "other".
TRAFFIC_CATEGORIES = {
    "feed_algorithm": ["SHORTS", "NOTIFICATION", "YT_OTHER_PAGE", "RELATED_VIDEO"],
    "organic_search": ["YT_SEARCH"],
    "organic_external": ["EXT_URL"],
    "organic_channel": ["YT_CHANNEL"],
    "subscriber": ["SUBSCRIBER"],
}
DEFAULT_CATEGORY = "other"

# Daily insight buckets: output column and the one source type it sums; other
# non-NULL types go to other_views.
TRAFFIC_BUCKETS = {
    "shorts_feed_views": "SHORTS",
    "search_views": "YT_SEARCH",
    "subscriber_views": "SUBSCRIBER",
    "notification_views": "NOTIFICATION",
    "channel_page_views": "YT_CHANNEL",
    "external_views": "EXT_URL",
}

# Content-type mart columns and the upper-cased creator content type they sum.
CONTENT_TYPES = {
    "shorts_views": "SHORTS",
    "vod_views": "VIDEO_ON_DEMAND",
    "live_views": "LIVE_STREAM",
}

PLATFORMS = ("youtube", "instagram", "facebook")
COMPLETENESS_LABELS = ("complete", "partial", "pending")
DISCOVERY_LABELS = ("algorithm_driven", "demand_driven", "mixed")
RETENTION_TIERS = ("high", "mid", "low")


def traffic_category(source_type: str | Column,
                     mapping: Mapping[str, Sequence[str]] = TRAFFIC_CATEGORIES,
                     default: str = DEFAULT_CATEGORY) -> Column:
    """Scorecard category of a traffic source type."""
    st = col_of(source_type)
    expr = None
    for category, types in mapping.items():
        cond = st.isin(list(types))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(default))


def classify_traffic(traffic: DataFrame, mapping: Mapping[str, Sequence[str]] = TRAFFIC_CATEGORIES,
                     default: str = DEFAULT_CATEGORY) -> DataFrame:
    """Adds ``source_category`` to traffic rows."""
    return traffic.withColumn("source_category",
                              traffic_category("traffic_source_type", mapping, default))


def flag_loops(retention: DataFrame, threshold: float = 100) -> DataFrame:
    """Adds ``is_loop_video``: watched percentage above the threshold; NULL stays NULL."""
    return retention.withColumn("is_loop_video", F.col("average_view_percentage") > F.lit(threshold))


def discovery_label(algorithm: Column, search: Column, external: Column, total: Column) -> Column:
    """'algorithm_driven' above a 0.7 algorithm share, else 'demand_driven' above a 0.3
    search + external share, else 'mixed' (also without traffic).

    Shares are compared by cross-multiplying integers, so no rounding enters.
    """
    has_total = total.isNotNull() & (total != 0)
    return (F.when(has_total & (algorithm * 10 > total * 7), F.lit("algorithm_driven"))
             .when(has_total & ((search + external) * 10 > total * 3), F.lit("demand_driven"))
             .otherwise(F.lit("mixed")))


def retention_tier(rounded_tenths: Column) -> Column:
    """Tier of a mean retention given in exact tenths: > 75 high, > 50 mid, else low."""
    return (F.when(rounded_tenths > 750, F.lit("high"))
             .when(rounded_tenths > 500, F.lit("mid"))
             .when(rounded_tenths.isNotNull(), F.lit("low")))


def feed_completeness(retention_views: Column, attributed_views: Column) -> Column:
    """'pending' without retention views, else 'partial' without attributed traffic."""
    return (F.when(retention_views.isNull(), F.lit("pending"))
             .when(attributed_views.isNull(), F.lit("partial"))
             .otherwise(F.lit("complete")))
