"""Daily gains of cumulative counters per clip publication and Pacific day.

Pipeline: latest snapshot per platform video and Pacific day -> observations of
each published clip from its publish day -> per-metric previous observation and
non-negative gain -> a dense spine up to the brand and platform's last collected
day, labelled by baseline and completeness.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortsight.functions.columns import instagram_views, pacific_date, week_start
from shortsight.functions.labels import PLATFORMS
from shortsight.operators.dedup import latest_per_key
from shortsight.operators.quality import check_non_negative, check_unique
from shortsight.operators.reshape import stack_variants, unpivot_metrics
from shortsight.operators.series import counter_gains, date_spine, forward_fill, previous_observation
from shortsight.plans.common import load, write_table
from shortsight.plans.videos import published_platform_catalog, video_dimension

log = logging.getLogger(__name__)

GAIN_METRICS = ["views", "likes", "comments"]
LIFETIME = {m: f"lifetime_{m}" for m in GAIN_METRICS}
SERIES = ["brand_id", "generated_video_id", "platform"]
PDS_COLUMNS = ["brand_id", "platform", "platform_video_id", "metric_date", "effective_at",
               "lifetime_views", "lifetime_likes", "lifetime_comments", "stats_source"]
OBSERVED_COLUMNS = ["brand_id", "generated_video_id", "platform", "metric_date",
                    "lifetime_views", "lifetime_likes", "lifetime_comments", "views_gain",
                    "likes_gain", "comments_gain", "baseline_kind", "stats_source", "effective_at"]
GAINS_COLUMNS = [
    "metric_date", "brand_id", "generated_video_id", "source_video_id", "generated_title",
    "platform", "platform_video_id", "youtube_video_id", "instagram_media_id",
    "facebook_video_id", "instagram_permalink", "canonical_publish_date",
    "platform_publish_date", "lifetime_views", "lifetime_likes", "lifetime_comments",
    "views_gain", "likes_gain", "comments_gain", "baseline_kind", "completeness_status",
    "has_snapshot", "stats_source", "effective_at",
]

def pds_order() -> list:
    """Newest collection of a Pacific day: latest effective_at (NULL last), then latest
    snapshot_date (NULL first); remaining ties take the greatest counters."""
    return [F.col("effective_at").desc_nulls_last(), F.col("snapshot_date").desc_nulls_first(),
            F.col("lifetime_views").desc_nulls_last(), F.col("lifetime_likes").desc_nulls_last(),
            F.col("lifetime_comments").desc_nulls_last(), F.col("stats_source").desc_nulls_last()]


def pacific_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows of branded YouTube, Instagram and Facebook videos with their
    Pacific metric_date and resolved lifetime counters (before the per-day pick)."""
    return (snapshots.where(F.col("brand_id").isNotNull() & F.col("video_id").isNotNull()
                            & F.col("channel_type").isin(list(PLATFORMS)))
                     .select("brand_id", F.col("channel_type").alias("platform"),
                             F.col("video_id").alias("platform_video_id"),
                             pacific_date("effective_at", "snapshot_date").alias("metric_date"),
                             "effective_at", "snapshot_date",
                             instagram_views(platform="channel_type").alias("lifetime_views"),
                             F.col("likes").alias("lifetime_likes"),
                             F.col("comments").alias("lifetime_comments"), "stats_source"))


def pacific_daily_snapshots(snapshots: DataFrame) -> DataFrame:
    """Latest snapshot per brand, platform, platform video and Pacific day."""
    latest = latest_per_key(pacific_rows(snapshots),
                            ["brand_id", "platform", "platform_video_id", "metric_date"],
                            pds_order(), tiebreak=False)
    return latest.select(*PDS_COLUMNS)


def collection_bounds(snapshots: DataFrame) -> DataFrame:
    """Last Pacific day collected per brand and platform, over every collected video.

    The per-day pick keeps every (video, day) present, so the greatest day is the
    same before and after it; aggregating the raw rows directly needs no sort and
    combines map-side to one row per brand and platform.
    """
    return (pacific_rows(snapshots).groupBy("brand_id", "platform")
                                   .agg(F.max("metric_date").alias("collection_end_date")))


def instagram_permalinks(queue: DataFrame) -> DataFrame:
    """Current permalink per brand and Instagram media id."""
    rows = queue.where(F.col("instagram_media_id").isNotNull())
    latest = latest_per_key(rows, ["brand_id", "instagram_media_id"],
                            [F.col("updated_at").desc_nulls_last(), F.col("id").desc_nulls_last()],
                            tiebreak=False)
    return latest.select("brand_id", "instagram_media_id", "permalink", F.col("id").alias("queue_id"))


def observed_gains_detail(catalog: DataFrame, pds: DataFrame) -> DataFrame:
    """Observations of each publication with per-metric previous observation, gains
    and baseline; keeps the previous-observation dates for completeness labels."""
    pubs = catalog.select(*SERIES, "platform_video_id", "platform_publish_date")
    obs = pds.select("brand_id", "platform", "platform_video_id", "metric_date", "effective_at",
                     *LIFETIME.values(), "stats_source")
    joined = (pubs.join(obs, ["brand_id", "platform", "platform_video_id"], "inner")
                  .where(F.col("metric_date") >= F.col("platform_publish_date")))
    order = [F.col("metric_date").asc()]
    with_prev = previous_observation(joined, SERIES, order, "metric_date", list(LIFETIME.values()))
    gains = counter_gains(with_prev, {v: f"{m}_gain" for m, v in LIFETIME.items()})
    return gains.withColumn("baseline_kind", baseline_kind())


def baseline_kind() -> F.Column:
    """What the gain was measured against: views, then likes, then comments; the
    first metric seen today or earlier decides (previous snapshot or zero at
    publication); 'missing' if none has been seen."""
    baseline = None
    for v in LIFETIME.values():
        seen = F.col(v).isNotNull() | F.col(f"{v}_prev").isNotNull()
        kind = F.when(F.col(f"{v}_prev").isNotNull(), F.lit("previous_snapshot")).otherwise(
            F.lit("zero_at_publication"))
        baseline = F.when(seen, kind) if baseline is None else baseline.when(seen, kind)
    return baseline.otherwise(F.lit("missing"))


def observed_daily_gains(catalog: DataFrame, pds: DataFrame) -> DataFrame:
    """Non-negative gains against the previous observation, per publication and day."""
    return observed_gains_detail(catalog, pds).select(*OBSERVED_COLUMNS)


def gain_completeness(has_row, metric_date, publish_date) -> F.Column:
    """'pending' without a snapshot or with a NULL counter; 'partial' when, for any
    metric, the previous observation is not yesterday, or there is none after the
    day following publication; otherwise 'complete'."""
    any_null = None
    partial = None
    for v in LIFETIME.values():
        null_term = F.col(v).isNull()
        any_null = null_term if any_null is None else any_null | null_term
        prev_date = F.col(f"{v}_prev_date")
        term = ((prev_date.isNotNull() & (prev_date != F.date_sub(metric_date, 1)))
                | (prev_date.isNull() & (metric_date > F.date_add(publish_date, 1))))
        partial = term if partial is None else partial | term
    return (F.when(~has_row | any_null, F.lit("pending"))
             .when(partial, F.lit("partial"))
             .otherwise(F.lit("complete")))


PUBLICATION_COLUMNS = [
    "brand_id", "platform", "platform_video_id", "generated_video_id", "source_video_id",
    "generated_title", "youtube_video_id", "instagram_media_id", "facebook_video_id",
    "instagram_permalink", "canonical_publish_date", "platform_publish_date",
]
# Shuffle key shared by every step of the dense build: one platform video.
VIDEO_SERIES = ["brand_id", "platform", "platform_video_id"]


def short_daily_gains(catalog: DataFrame, pds: DataFrame, permalinks: DataFrame,
                      bounds: DataFrame) -> DataFrame:
    """Dense daily gains per publication from its publish day to the last collected
    day of its brand and platform (both included).

    Publications and snapshots are hash partitioned once by platform video. The
    publications are expanded to one spine row per day only after that, so the dense
    rows never move. The union of spine and observations keeps the partitioning, and
    the per-series window that derives previous observations, gains and labels, and
    drops spine rows for days that have an observation, needs no further shuffle.
    """
    links = permalinks.select("brand_id", "instagram_media_id",
                              F.col("permalink").alias("instagram_permalink"))
    pubs = (catalog.join(bounds, ["brand_id", "platform"], "inner")
                   .join(links, ["brand_id", "instagram_media_id"], "left"))
    values = [*LIFETIME.values(), "effective_at", "stats_source"]
    pubs = pubs.repartition(*VIDEO_SERIES)
    spine = (date_spine(pubs, "platform_publish_date", "collection_end_date", "metric_date")
             .select(*PUBLICATION_COLUMNS, "metric_date",
                     *[F.lit(None).cast(pds.schema[c].dataType).alias(c) for c in values],
                     F.lit(False).alias("_has_row")))
    # A sort-merge join keeps the platform-video partitioning of both sides and can spill.
    observed = (pds.repartition(*VIDEO_SERIES)
                   .join(pubs.drop("collection_end_date").hint("merge"), VIDEO_SERIES, "inner")
                   .where(F.col("metric_date") >= F.col("platform_publish_date"))
                   .select(*PUBLICATION_COLUMNS, "metric_date", *values, F.lit(True).alias("_has_row")))
    rows = spine.unionByName(observed)
    series = [*VIDEO_SERIES, "generated_video_id"]
    order = [F.col("metric_date").asc(), F.col("_has_row").desc()]
    w = Window.partitionBy(*series).orderBy(*order)
    same_day_seen = (F.lag("metric_date").over(w) == F.col("metric_date")) & ~F.col("_has_row")
    rows = previous_observation(rows.withColumn("_covered", F.coalesce(same_day_seen, F.lit(False))),
                                series, order, "metric_date", list(LIFETIME.values()))
    rows = counter_gains(rows.where(~F.col("_covered")), {v: f"{m}_gain" for m, v in LIFETIME.items()})
    has_row = F.col("_has_row")
    return (rows.withColumn("baseline_kind", F.when(has_row, baseline_kind()))
                .withColumn("has_snapshot", has_row)
                .withColumn("completeness_status",
                            gain_completeness(has_row, F.col("metric_date"), F.col("platform_publish_date")))
                .select(*GAINS_COLUMNS))


def gains_metric_long(observed: DataFrame) -> DataFrame:
    """Observed gains stacked in long form, one row per metric with a lifetime value."""
    metrics = {m: (f"lifetime_{m}", f"{m}_gain") for m in GAIN_METRICS}
    return unpivot_metrics(observed, ["brand_id", "generated_video_id", "platform", "metric_date"],
                           metrics)


def forward_filled_lifetimes(gains: DataFrame) -> DataFrame:
    """Lifetime counters with the last observed value carried forward per metric."""
    order = [F.col("metric_date").asc()]
    filled = forward_fill(gains, SERIES, order, {v: f"filled_{m}" for m, v in LIFETIME.items()})
    return filled.select(*SERIES, "metric_date", "filled_views", "filled_likes", "filled_comments",
                         (F.col("lifetime_views").isNull() & F.col("filled_views").isNotNull())
                         .alias("carried"))


def counter_corrections(pds: DataFrame) -> DataFrame:
    """Observations below the previous non-NULL observation of the same series and metric."""
    series = ["brand_id", "platform", "platform_video_id"]
    prev = previous_observation(pds, series, [F.col("metric_date").asc()], "metric_date",
                                list(LIFETIME.values()))
    variants = {m: {"value": F.col(v), "previous_value": F.col(f"{v}_prev"),
                    "previous_date": F.col(f"{v}_prev_date")} for m, v in LIFETIME.items()}
    long = stack_variants(prev, [*series, "metric_date"], variants, "metric",
                          F.col("value").isNotNull() & (F.col("value") < F.col("previous_value")))
    return long.select(*series, "metric_date", "metric", "value", "previous_value",
                       "previous_date", (F.col("previous_value") - F.col("value")).alias("drop_amount"))


def snapshot_gap_report(gains: DataFrame) -> DataFrame:
    """Per publication: spine days, days with and without a snapshot, labels, span."""
    status = F.col("completeness_status")
    agg = gains.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("spine_days"),
        F.count(F.when(F.col("has_snapshot"), 1)).alias("snapshot_days"),
        F.count(F.when(status == "pending", 1)).alias("pending_days"),
        F.count(F.when(status == "partial", 1)).alias("partial_days"),
        F.count(F.when(status == "complete", 1)).alias("complete_days"),
        F.min("metric_date").alias("first_date"), F.max("metric_date").alias("last_date"),
        F.max(F.when(F.col("has_snapshot"), F.col("metric_date"))).alias("last_snapshot_date"))
    return agg.select(*SERIES, "spine_days", "snapshot_days",
                      (F.col("spine_days") - F.col("snapshot_days")).alias("missing_days"),
                      "pending_days", "partial_days", "complete_days", "first_date", "last_date",
                      "last_snapshot_date")


def brand_daily_gains_rollup(gains: DataFrame) -> DataFrame:
    """Dashboard totals per brand, platform and Pacific day."""
    status = F.col("completeness_status")
    return gains.groupBy("brand_id", "platform", "metric_date").agg(
        *[F.coalesce(F.sum(f"{m}_gain"), F.lit(0)).cast("long").alias(f"{m}_gained")
          for m in GAIN_METRICS],
        F.count(F.lit(1)).alias("publications"),
        F.count(F.when(F.col("has_snapshot"), 1)).alias("with_snapshot"),
        F.count(F.when(status == "complete", 1)).alias("complete_rows"),
        F.count(F.when(status == "partial", 1)).alias("partial_rows"),
        F.count(F.when(status == "pending", 1)).alias("pending_rows"))


def top_gaining_videos_weekly(gains: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` publications with the most views gained per brand and Monday week.

    ``row_number() <= top`` is planned with a partial group limit before the
    shuffle, so a large brand-week ships at most ``top`` rows per map task.
    """
    weekly = (gains.withColumn("week_start", week_start("metric_date"))
                   .groupBy("brand_id", "week_start", "generated_video_id", "platform")
                   .agg(F.coalesce(F.sum("views_gain"), F.lit(0)).cast("long").alias("views_gained")))
    w = Window.partitionBy("brand_id", "week_start").orderBy(
        F.col("views_gained").desc(), F.col("generated_video_id").asc(), F.col("platform").asc())
    ranked = weekly.withColumn("position", F.row_number().over(w)).where(F.col("position") <= top)
    return ranked.select("brand_id", "week_start", F.col("position").cast("int"),
                         "generated_video_id", "platform", "views_gained")


def latest_series_views(pds: DataFrame) -> DataFrame:
    """Per platform video: lifetime views on its latest day with non-NULL views."""
    return (pds.where(F.col("lifetime_views").isNotNull())
               .groupBy("brand_id", "platform", "platform_video_id")
               .agg(F.max(F.struct("metric_date", "lifetime_views")).alias("_l"))
               .select("brand_id", "platform", "platform_video_id",
                       F.col("_l.lifetime_views").alias("latest_views")))


def cross_platform_views(catalog: DataFrame, pds: DataFrame) -> DataFrame:
    """Latest lifetime views of each published clip per platform, side by side."""
    joined = catalog.join(latest_series_views(pds), ["brand_id", "platform", "platform_video_id"],
                          "left")
    by_platform = {p: F.max(F.when(F.col("platform") == p, F.col("latest_views"))) for p in PLATFORMS}
    agg = joined.groupBy("generated_video_id", "brand_id").agg(
        *[e.alias(f"{p}_views") for p, e in by_platform.items()],
        F.count(F.lit(1)).cast("int").alias("platforms_published"))
    total = sum((F.coalesce(F.col(f"{p}_views"), F.lit(0)) for p in PLATFORMS), F.lit(0))
    return agg.select("generated_video_id", "brand_id", "youtube_views", "instagram_views",
                      "facebook_views", total.cast("long").alias("total_views"), "platforms_published")


def unmapped_series_report(pds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Collected platform videos no published, branded clip claims."""
    keys = ["brand_id", "platform", "platform_video_id"]
    unmapped = pds.join(catalog.select(*keys).distinct(), keys, "left_anti")
    return (unmapped.groupBy(*keys)
                    .agg(F.count(F.lit(1)).alias("days"), F.min("metric_date").alias("first_date"),
                         F.max(F.struct("metric_date", "lifetime_views")).alias("_l"))
                    .select(*keys, "days", "first_date", F.col("_l.metric_date").alias("last_date"),
                            F.col("_l.lifetime_views").alias("last_views")))


# ---------------------------------------------------------------- checks

def gains_unique_check(observed: DataFrame) -> DataFrame:
    keys = ["metric_date", "brand_id", "generated_video_id", "platform"]
    return check_unique(observed, keys)


def gains_nonnegative_check(observed: DataFrame) -> DataFrame:
    return check_non_negative(observed, ["views_gain", "likes_gain", "comments_gain"]).select(
        "brand_id", "generated_video_id", "platform", "metric_date", "views_gain", "likes_gain",
        "comments_gain")


def gains_reconcile_check(long: DataFrame) -> DataFrame:
    """Rows before any downward correction whose running gain differs from the
    lifetime counter (NULL-safe)."""
    series = ["brand_id", "generated_video_id", "platform", "metric"]
    w = Window.partitionBy(*series).orderBy(F.col("metric_date").asc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (long.withColumn("cumulative_gain", F.sum("gain").over(running))
                .withColumn("previous_lifetime_value", F.lag("lifetime_value").over(w)))
    correction = (F.col("previous_lifetime_value").isNotNull()
                  & (F.col("lifetime_value") < F.col("previous_lifetime_value")))
    rows = rows.withColumn("_corrections", F.sum(F.when(correction, 1).otherwise(0)).over(running))
    bad = rows.where((F.col("_corrections") == 0)
                     & ~F.col("cumulative_gain").eqNullSafe(F.col("lifetime_value")))
    return bad.select("brand_id", "generated_video_id", "platform", "metric", "metric_date",
                      "lifetime_value", "previous_lifetime_value",
                      F.col("cumulative_gain").cast("long"))


def warn_of_bad_gains(gains: DataFrame) -> None:
    """Run the gains checks over a written gains table and log a warning for each that fails."""
    observed = gains.where("has_snapshot")
    found = {"repeated keys": gains_unique_check(gains),
             "negative gains": gains_nonnegative_check(gains),
             "gains that miss the lifetime counter": gains_reconcile_check(gains_metric_long(observed))}
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(fault).alias("fault"), "n")
              for fault, df in found.items()]
    for row in reduce(DataFrame.unionByName, counts).where("n > 0").collect():
        log.warning("daily gains: %d rows with %s", row.n, row.fault)


# ---------------------------------------------------------------- jobs

def _catalog_and_pds(spark: SparkSession, source_dir: str):
    videos, snaps = load(spark, source_dir, "generated_videos", "video_snapshots")
    return published_platform_catalog(video_dimension(videos)), pacific_daily_snapshots(snaps)


def build_short_daily_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    videos, snaps, queue = load(spark, source_dir, "generated_videos", "video_snapshots",
                                "instagram_queue", validate=True)
    catalog = published_platform_catalog(video_dimension(videos))
    return short_daily_gains(catalog, pacific_daily_snapshots(snaps), instagram_permalinks(queue),
                             collection_bounds(snaps))


def run_short_daily_gains(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Builds and writes the dense daily gains table, then checks what was written."""
    written = write_table(build_short_daily_gains(spark, source_dir), "short_daily_gains", target)
    warn_of_bad_gains(written)
    return written


def run_observed_daily_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-negative gains against the previous observation, per publication and day."""
    return observed_daily_gains(*_catalog_and_pds(spark, source_dir))


def run_pacific_daily_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest snapshot per brand, platform, platform video and Pacific day."""
    return pacific_daily_snapshots(load(spark, source_dir, "video_snapshots"))


def run_collection_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last Pacific day collected per brand and platform, over every collected video."""
    return collection_bounds(load(spark, source_dir, "video_snapshots"))


def run_instagram_permalinks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current permalink per brand and Instagram media id."""
    return instagram_permalinks(load(spark, source_dir, "instagram_queue"))


def run_gains_metric_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed gains stacked in long form, one row per metric with a lifetime value."""
    return gains_metric_long(observed_daily_gains(*_catalog_and_pds(spark, source_dir)))


def run_forward_filled_lifetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime counters with the last observed value carried forward per metric."""
    return forward_filled_lifetimes(build_short_daily_gains(spark, source_dir))


def run_counter_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations below the previous non-NULL observation of the same series and metric."""
    return counter_corrections(pacific_daily_snapshots(load(spark, source_dir, "video_snapshots")))


def run_snapshot_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per publication: spine days, days with and without a snapshot, labels, span."""
    return snapshot_gap_report(build_short_daily_gains(spark, source_dir))


def run_brand_daily_gains_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard totals per brand, platform and Pacific day."""
    return brand_daily_gains_rollup(build_short_daily_gains(spark, source_dir))


def run_top_gaining_videos_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``top`` publications with the most views gained per brand and Monday week."""
    return top_gaining_videos_weekly(build_short_daily_gains(spark, source_dir))


def run_cross_platform_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest lifetime views of each published clip per platform, side by side."""
    catalog, pds = _catalog_and_pds(spark, source_dir)
    return cross_platform_views(catalog, pds)


def run_unmapped_series_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collected platform videos no published, branded clip claims."""
    catalog, pds = _catalog_and_pds(spark, source_dir)
    return unmapped_series_report(pds, catalog)


def source_video_reuse(dimension: DataFrame, cross_views: DataFrame) -> DataFrame:
    """Clips cut, clips published, brands and latest views per long source video.

    A few source videos are very common; the grouped counts and the distinct
    brand count are combined map-side, so a hot source video costs one partial
    row per map task.
    """
    clips = dimension.where(F.col("source_video_id").isNotNull()).select(
        "generated_video_id", "source_video_id", "publish_status", "brand_id")
    views = cross_views.select("generated_video_id", F.col("total_views").alias("_views"))
    joined = clips.join(views, "generated_video_id", "left")
    return joined.groupBy("source_video_id").agg(
        F.count(F.lit(1)).alias("clips"),
        F.count(F.when(F.col("publish_status") == "published", 1)).alias("published_clips"),
        F.count_distinct("brand_id").alias("brands"),
        F.coalesce(F.sum("_views"), F.lit(0)).cast("long").alias("total_views"),
        F.max("_views").alias("best_clip_views"))


def run_source_video_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clips cut, clips published, brands and latest views per long source video."""
    videos, snaps = load(spark, source_dir, "generated_videos", "video_snapshots")
    dimension = video_dimension(videos)
    catalog = published_platform_catalog(dimension)
    return source_video_reuse(dimension, cross_platform_views(catalog, pacific_daily_snapshots(snaps)))
