"""Data-quality checks over the marts and validations of the raw sources.

Each check is a lazy DataFrame of offending rows; empty means pass. The check
functions take mart DataFrames, so the hourly build runs them on the tables it
has just written and the stand-alone jobs on freshly planned marts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.functions.labels import (
    COMPLETENESS_LABELS,
    DISCOVERY_LABELS,
    PLATFORMS,
    RETENTION_TIERS,
)
from shortsight.functions.labels import TRAFFIC_BUCKETS
from shortsight.operators.dedup import flag_repeats
from shortsight.operators.quality import (
    check_accepted_values,
    check_not_null,
    check_parts_sum,
    check_range,
    check_unique,
)
from shortsight.plans import channels, comments, gains, metrics, videos, youtube
from shortsight.plans.gains import (
    gains_nonnegative_check,
    gains_reconcile_check,
    gains_unique_check,
)
from shortsight.session import new_run_folder
from shortsight.sources import GRAIN_KEYS, LOAD_TIME, TABLES, publish, read_source, validate_source

# Required (never NULL) columns of each mart.
REQUIRED_COLUMNS = {
    "brand_content_type_daily": ["brand_id", "owner_user_id", "channel_id", "metric_date",
                                 "shorts_views", "vod_views", "live_views"],
    "youtube_insights_daily": ["metric_date", "generated_video_id", "owner_user_id", "brand_id",
                               "youtube_video_id", "completeness_status"],
    "short_daily_gains": ["metric_date", "brand_id", "generated_video_id", "platform",
                          "platform_video_id", "canonical_publish_date", "completeness_status"],
    "video_daily_metrics": ["snapshot_date", "brand_id", "channel_type", "video_id"],
    "video_daily_deltas": ["snapshot_date", "brand_id", "channel_type", "video_id"],
    "channel_daily_growth": ["snapshot_date", "brand_id", "channel_type"],
    "social_comment_feed": ["comment_sk", "platform", "comment_id"],
    "video_dimension": ["generated_video_id", "brand_id"],
    "video_performance_summary": ["youtube_video_id", "effective_publish_at", "brand_id"],
    "video_lifecycle": ["video_id", "snapshot_date", "days_since_publish", "brand_id"],
}
# Single-column keys checked for repeats (NULLs skipped).
UNIQUE_COLUMNS = [("video_dimension", "generated_video_id"), ("social_comment_feed", "comment_sk"),
                  ("video_performance_summary", "youtube_video_id")]
# Accepted values per mart column (exact, case-sensitive; NULL passes).
ACCEPTED_VALUES = [
    ("youtube_insights_daily", "completeness_status", COMPLETENESS_LABELS),
    ("short_daily_gains", "completeness_status", COMPLETENESS_LABELS),
    ("short_daily_gains", "platform", PLATFORMS),
    ("video_daily_metrics", "channel_type", PLATFORMS),
    ("social_comment_feed", "platform", PLATFORMS),
    ("video_performance_summary", "discovery_label", DISCOVERY_LABELS),
    ("video_performance_summary", "retention_tier", RETENTION_TIERS),
]
FRESHNESS_WARN_HOURS = 25
FRESHNESS_ERROR_HOURS = 48
DEFAULT_AS_OF = dt.datetime(2026, 4, 1, 12, 0, 0)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- mart checks

def mart_not_null_check(marts: Mapping[str, DataFrame]) -> DataFrame:
    return _union_all([check_not_null(marts[m], cols, m) for m, cols in REQUIRED_COLUMNS.items()])


def insights_unique_check(insights: DataFrame) -> DataFrame:
    return check_unique(insights, ["generated_video_id", "metric_date"])


def deltas_unique_check(deltas: DataFrame) -> DataFrame:
    return check_unique(deltas, ["snapshot_date", "brand_id", "channel_type", "video_id"])


def column_unique_check(marts: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for mart, col in UNIQUE_COLUMNS:
        dup = check_unique(marts[mart], [col], skip_null=True)
        frames.append(dup.select(F.lit(mart).alias("mart_name"), F.lit(col).alias("column_name"),
                                 F.col(col).cast("string").alias("value"), "row_count"))
    return _union_all(frames)


def accepted_values_check(marts: Mapping[str, DataFrame]) -> DataFrame:
    return _union_all([check_accepted_values(marts[m], c, v, m) for m, c, v in ACCEPTED_VALUES])


def engagement_rate_range_check(metrics_df: DataFrame) -> DataFrame:
    return check_range(metrics_df, "engagement_rate", 0.0, 1.0).select(
        "snapshot_date", "brand_id", "channel_type", "video_id", "engagement_count",
        "primary_exposure", "engagement_rate")


def insights_traffic_reconcile_check(insights: DataFrame) -> DataFrame:
    parts = [*TRAFFIC_BUCKETS, "other_views"]
    return check_parts_sum(insights, parts, "source_attributed_views").select(
        "metric_date", "youtube_video_id", "bucket_sum", "source_attributed_views")


def summary_traffic_reconcile_check(summary: DataFrame, traffic: DataFrame) -> DataFrame:
    totals = traffic.groupBy("video_id").agg(F.sum("views").cast("long").alias("traffic_total"))
    j = summary.join(totals, summary["youtube_video_id"] == totals["video_id"], "inner")
    cats = ["algorithm_views", "search_views", "external_views", "channel_views",
            "subscriber_views", "other_views"]
    category_sum = sum((F.coalesce(F.col(c), F.lit(0)) for c in cats), F.lit(0)).cast("long")
    j = j.withColumn("category_sum", category_sum)
    pct_bad = None
    for p in ("algorithm_pct", "search_pct", "subscriber_pct"):
        v = F.coalesce(F.col(p), F.lit(0.0))
        term = (v < 0) | (v > 100.5)
        pct_bad = term if pct_bad is None else pct_bad | term
    fails = (F.coalesce(F.abs(F.col("category_sum") - F.col("traffic_total")) > 1, F.lit(False))
             | pct_bad
             | F.coalesce((F.col("traffic_total") == 0) & (F.col("category_sum") > 0), F.lit(False)))
    return j.where(fails).select("youtube_video_id", "traffic_total", "category_sum")


def content_type_daily_check(mart: DataFrame) -> DataFrame:
    agg = mart.groupBy("brand_id", "metric_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.least("shorts_views", "vod_views", "live_views")).alias("min_views"))
    return agg.where((F.col("row_count") > 1) | (F.col("min_views") < 0))


def weighted_retention_check(summary: DataFrame, retention: DataFrame) -> DataFrame:
    """Scorecard values that differ from a recomputation straight from raw retention.

    The means are worked out here from plain sums over days with more than five views,
    not by the functions that build the scorecard.
    """
    def mean(value: str):
        counted = (F.col("views") > 5) & F.col(value).isNotNull()
        views = F.col("views").cast("decimal(12,0)")
        total = F.sum(F.when(counted, F.col(value).cast("decimal(16,6)") * views))
        return F.round(total.cast("decimal(26,6)")
                       / F.sum(F.when(counted, views)).cast("decimal(12,0)"), 1).cast("double")

    expected = retention.groupBy(F.col("video_id").alias("_vid")).agg(
        mean("average_view_percentage").alias("expected_retention_pct"),
        mean("average_view_duration_seconds").alias("expected_duration_sec"))
    j = summary.join(expected, summary["youtube_video_id"] == expected["_vid"], "inner")
    differs = (~F.col("avg_retention_pct").eqNullSafe(F.col("expected_retention_pct"))
               | ~F.col("avg_duration_sec").eqNullSafe(F.col("expected_duration_sec")))
    return j.where(differs).select("youtube_video_id", "avg_retention_pct", "expected_retention_pct",
                                   "avg_duration_sec", "expected_duration_sec")


CHECKS = (
    "mart_not_null_check", "gains_unique_check", "insights_unique_check", "deltas_unique_check",
    "column_unique_check", "accepted_values_check", "gains_nonnegative_check",
    "engagement_rate_range_check", "gains_reconcile_check", "insights_traffic_reconcile_check",
    "summary_traffic_reconcile_check", "content_type_daily_check", "weighted_retention_check",
)


def check_builders(marts: Mapping[str, DataFrame], traffic: DataFrame, retention: DataFrame) -> dict:
    """Every check, by name, as a function that plans it over the given inputs.

    ``marts`` also holds the observed gains under ``_observed_daily_gains``.
    """
    def observed() -> DataFrame:
        return marts["_observed_daily_gains"]

    return {
        "mart_not_null_check": lambda: mart_not_null_check(marts),
        "gains_unique_check": lambda: gains_unique_check(observed()),
        "insights_unique_check": lambda: insights_unique_check(marts["youtube_insights_daily"]),
        "deltas_unique_check": lambda: deltas_unique_check(marts["video_daily_deltas"]),
        "column_unique_check": lambda: column_unique_check(marts),
        "accepted_values_check": lambda: accepted_values_check(marts),
        "gains_nonnegative_check": lambda: gains_nonnegative_check(observed()),
        "engagement_rate_range_check": lambda: engagement_rate_range_check(marts["video_daily_metrics"]),
        "gains_reconcile_check": lambda: gains_reconcile_check(gains.gains_metric_long(observed())),
        "insights_traffic_reconcile_check": lambda: insights_traffic_reconcile_check(
            marts["youtube_insights_daily"]),
        "summary_traffic_reconcile_check": lambda: summary_traffic_reconcile_check(
            marts["video_performance_summary"], traffic),
        "content_type_daily_check": lambda: content_type_daily_check(marts["brand_content_type_daily"]),
        "weighted_retention_check": lambda: weighted_retention_check(marts["video_performance_summary"],
                                                                     retention),
    }


def all_checks(marts: Mapping[str, DataFrame], traffic: DataFrame,
               retention: DataFrame) -> dict[str, DataFrame]:
    """Every check, by name, over the given marts and raw inputs."""
    return {name: build() for name, build in check_builders(marts, traffic, retention).items()}


def check_report(checks: Mapping[str, DataFrame]) -> DataFrame:
    """(check_name, failing_rows, passed), one row per check, as one lazy union."""
    rows = [c.agg(F.count(F.lit(1)).alias("failing_rows"))
             .select(F.lit(name).alias("check_name"), "failing_rows") for name, c in checks.items()]
    return _union_all(rows).withColumn("passed", F.col("failing_rows") == 0)


# ---------------------------------------------------------------- planned marts

class PlannedMarts(Mapping):
    """Full builds of the marts, each planned only when first used."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.raw = {n: read_source(spark, n, source_dir) for n in TABLES}
        self._built: dict[str, DataFrame] = {}
        r = self.raw
        self._plans = {
            "video_dimension": lambda: videos.video_dimension(r["generated_videos"]),
            "video_daily_metrics": lambda: metrics.daily_metrics(r["video_snapshots"]),
            "video_daily_deltas": lambda: metrics.daily_deltas(self["video_daily_metrics"]),
            "video_lifecycle": lambda: metrics.video_lifecycle(self["video_daily_metrics"],
                                                               r["generated_videos"]),
            "channel_daily_growth": lambda: channels.channel_daily_growth(r["channel_subscribers"]),
            "brand_content_type_daily": lambda: channels.brand_content_type_daily(r["yt_content_types"]),
            "youtube_insights_daily": lambda: youtube.youtube_insights_daily(
                r["yt_video_retention"], r["yt_traffic_sources"], self["video_dimension"]),
            "short_daily_gains": lambda: gains.short_daily_gains(
                self["_catalog"], self["_pds"], gains.instagram_permalinks(r["instagram_queue"]),
                gains.collection_bounds(r["video_snapshots"])),
            "video_performance_summary": lambda: youtube.video_performance_summary(
                r["generated_videos"], self["video_daily_metrics"], r["yt_traffic_sources"],
                r["yt_video_retention"]),
            "social_comment_feed": lambda: comments.social_comment_feed(r["social_comments"],
                                                                        self["video_dimension"]),
            "_catalog": lambda: videos.published_platform_catalog(self["video_dimension"]),
            "_pds": lambda: gains.pacific_daily_snapshots(r["video_snapshots"]),
            "_observed_daily_gains": lambda: gains.observed_daily_gains(self["_catalog"], self["_pds"]),
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._plans[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._plans)

    def __len__(self) -> int:
        return len(self._plans)


def plan_marts(spark: SparkSession, source_dir: str) -> PlannedMarts:
    """Full builds of every mart, planned lazily and not written."""
    return PlannedMarts(spark, source_dir)


def _planned_check(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    marts = plan_marts(spark, source_dir)
    builders = check_builders(marts, marts.raw["yt_traffic_sources"], marts.raw["yt_video_retention"])
    return builders[name]()


def _check_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _planned_check(spark, source_dir, name)
    job.__name__ = f"run_{name}"
    job.__doc__ = f"Runs {name} over full builds of the marts it reads."
    return job


run_mart_not_null_check = _check_job("mart_not_null_check")
run_gains_unique_check = _check_job("gains_unique_check")
run_insights_unique_check = _check_job("insights_unique_check")
run_deltas_unique_check = _check_job("deltas_unique_check")
run_column_unique_check = _check_job("column_unique_check")
run_accepted_values_check = _check_job("accepted_values_check")
run_gains_nonnegative_check = _check_job("gains_nonnegative_check")
run_engagement_rate_range_check = _check_job("engagement_rate_range_check")
run_gains_reconcile_check = _check_job("gains_reconcile_check")
run_insights_traffic_reconcile_check = _check_job("insights_traffic_reconcile_check")
run_summary_traffic_reconcile_check = _check_job("summary_traffic_reconcile_check")
run_content_type_daily_check = _check_job("content_type_daily_check")
run_weighted_retention_check = _check_job("weighted_retention_check")


# ---------------------------------------------------------------- source validations

def source_freshness(sources: Mapping[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF,
                     warn_hours: float = FRESHNESS_WARN_HOURS,
                     error_hours: float = FRESHNESS_ERROR_HOURS) -> DataFrame:
    """One status row per timed source from the age of its newest load time (UTC)."""
    # As text, because a datetime literal would be read in the driver's own time zone.
    as_of_ts = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz").cast("timestamp")
    rows = []
    for name, col in LOAD_TIME.items():
        newest = sources[name].agg(F.max(F.col(col).cast("timestamp")).alias("max_loaded_at"))
        rows.append(newest.select(F.lit(name).alias("source_name"), "max_loaded_at"))
    out = _union_all(rows)
    age = (F.unix_micros(as_of_ts) - F.unix_micros(F.col("max_loaded_at"))).cast("double") / 3.6e9
    out = out.withColumn("age_hours", age)
    status = (F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_hours), F.lit("error"))
               .when(F.col("age_hours") > warn_hours, F.lit("warn")).otherwise(F.lit("pass")))
    return out.withColumn("status", status)


def source_null_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and NULL count of every column of every raw table, one scan each."""
    frames = []
    for name, df in sources.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns])
        stacked = counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                     F.col(c).alias("null_count")) for c in df.columns])))
        frames.append(stacked)
    return _union_all(frames)


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of a table whose grain key is incomplete or repeated. Rows that surely are neither do not move."""
    incomplete = _incomplete(keys)
    complete = flag_repeats(df.where(~incomplete), keys).where("_repeats").drop("_repeats")
    repeated = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return df.where(incomplete).unionByName(complete.join(repeated.select(*keys), keys, "left_semi"))


def _incomplete(keys: list[str]) -> Column:
    return reduce(or_, [F.col(k).isNull() for k in keys])


def violation_summary(df: DataFrame, violating: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """One row that counts a table's rows and, by kind, its ``violating`` ones.

    Rows that repeat exactly repeat their key too, or lack it. They are all among the
    violating ones, so no other row is compared.
    """
    rows = violating.groupBy(*violating.columns).agg(F.count(F.lit(1)).alias("_copies"))
    by_key = rows.groupBy(*keys).agg(F.sum("_copies").alias("_n"), F.sum(F.col("_copies") - 1).alias("_again"))
    incomplete = _incomplete(keys)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    found = by_key.agg(total(F.when(incomplete, F.col("_n"))).alias("null_key_rows"),
                       total(F.when(~incomplete, F.col("_n"))).alias("repeated_key_rows"),
                       F.count(F.when(~incomplete, 1)).alias("repeated_keys"),
                       total(F.col("_again")).alias("exact_repeat_rows"))
    return df.agg(F.count(F.lit(1)).alias("total_rows")).crossJoin(found).select(
        F.lit(name).alias("table_name"), "total_rows", "null_key_rows", "repeated_key_rows", "repeated_keys",
        "exact_repeat_rows")


def source_key_violations(spark: SparkSession, source_dir: str,
                          quarantine: str | None = None) -> DataFrame:
    """Per raw table: rows with an incomplete or repeated grain key, and exact repeats.

    Violating rows are written to ``quarantine/<table>`` and counted there.
    """
    folder = quarantine or new_run_folder(spark, "source_key_violations")
    summaries = []
    for name in TABLES:
        df = read_source(spark, name, source_dir, validate=True)
        violating = publish(key_violations(df, GRAIN_KEYS[name]), f"{folder}/{name}")
        summaries.append(violation_summary(df, violating, name, GRAIN_KEYS[name]))
    return _union_all(summaries)


def run_source_freshness(spark: SparkSession, source_dir: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One status row per timed source from the age of its newest load time (UTC)."""
    return source_freshness({n: read_source(spark, n, source_dir) for n in LOAD_TIME}, as_of)


def run_source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validates every raw file against its declared schema, then profiles it."""
    for n in TABLES:
        validate_source(spark, n, source_dir)
    return source_null_profile({n: read_source(spark, n, source_dir) for n in TABLES})


def run_source_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows with an incomplete or repeated grain key, and exact repeats."""
    return source_key_violations(spark, source_dir)
