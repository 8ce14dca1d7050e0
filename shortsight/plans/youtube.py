"""YouTube analytics: traffic buckets and categories, weighted retention, the
daily insights table and the per-clip scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortsight.functions.columns import round_half_away_tenths, safe_ratio
from shortsight.functions.labels import (
    TRAFFIC_BUCKETS,
    TRAFFIC_CATEGORIES,
    discovery_label,
    feed_completeness,
    flag_loops,
    retention_tier,
    traffic_category,
)
from shortsight.operators.aggregate import collapse_max, pivot_sums, weighted_mean, weighted_sums
from shortsight.operators.dedup import latest_per_key, latest_with_count
from shortsight.plans.common import load, write_table
from shortsight.plans.metrics import daily_metrics
from shortsight.plans.videos import duration_from_plan, video_dimension

DAY_VIDEO = ["snapshot_date", "video_id"]
ID_COLUMNS = ["generated_video_id", "owner_user_id", "brand_id"]
PIVOT_COLUMNS = ["snapshot_date", "video_id", *ID_COLUMNS, *TRAFFIC_BUCKETS, "other_views",
                 "source_attributed_views", "fetched_at"]
RETENTION_DAILY_COLUMNS = ["snapshot_date", "video_id", *ID_COLUMNS, "views",
                           "average_view_percentage", "average_view_duration_seconds",
                           "subscribers_gained", "fetched_at", "is_loop_video"]
INSIGHT_COLUMNS = [
    "metric_date", "generated_video_id", "owner_user_id", "brand_id", "youtube_video_id",
    "generated_title", "views", *TRAFFIC_BUCKETS, "other_views", "source_attributed_views",
    "subscribers_gained", "average_view_percentage", "average_view_duration_seconds",
    "completeness_status", "effective_at",
]
CATEGORY_OUTPUT = {
    "feed_algorithm": "algorithm_views", "organic_search": "search_views",
    "organic_external": "external_views", "organic_channel": "channel_views",
    "subscriber": "subscriber_views", "other": "other_views",
}
MIX_COLUMNS = ["video_id", "traffic_total", *CATEGORY_OUTPUT.values(), "algorithm_pct",
               "search_pct", "subscriber_pct", "discovery_label"]
SUMMARY_COLUMNS = [
    "youtube_video_id", "generated_title", "effective_publish_at", "brand_id",
    "video_duration_sec", "total_views", *CATEGORY_OUTPUT.values(), "algorithm_pct", "search_pct",
    "subscriber_pct", "discovery_label", "avg_retention_pct", "avg_duration_sec",
    "total_subs_gained", "ever_looped", "days_with_data", "retention_tier",
]


def traffic_daily_pivot(traffic: DataFrame) -> DataFrame:
    """Views per day and video in six named buckets, the rest, and a total.

    An absent bucket is NULL; a NULL source type counts only in the total.
    """
    extra = [F.sum("views").cast("long").alias("source_attributed_views"),
             *[F.max(c).alias(c) for c in ID_COLUMNS], F.max("fetched_at").alias("fetched_at")]
    pivot = pivot_sums(traffic, DAY_VIDEO, "traffic_source_type", "views", TRAFFIC_BUCKETS,
                       rest="other_views", extra=extra)
    return pivot.select(*[F.col(c).cast("long") if c in (*TRAFFIC_BUCKETS, "other_views") else F.col(c)
                          for c in PIVOT_COLUMNS])


def retention_daily_collapse(retention: DataFrame) -> DataFrame:
    """One retention row per day and video by column-wise maxima, plus a loop flag."""
    cols = [c for c in RETENTION_DAILY_COLUMNS if c not in (*DAY_VIDEO, "is_loop_video")]
    return flag_loops(collapse_max(retention, DAY_VIDEO, cols)).select(*RETENTION_DAILY_COLUMNS)


def youtube_insights_daily(retention: DataFrame, traffic: DataFrame, dimension: DataFrame) -> DataFrame:
    """Retention beside traffic buckets per day and YouTube clip.

    Both sides are aggregated on (day, video) first, so the full outer join reuses
    their partitioning and needs no further shuffle.
    """
    r = retention_daily_collapse(retention).drop("is_loop_video")
    t = traffic_daily_pivot(traffic)
    r = r.select(*[F.col(c).alias(f"r_{c}") for c in r.columns])
    t = t.select(*[F.col(c).alias(f"t_{c}") for c in t.columns])
    j = r.join(t, (F.col("r_snapshot_date") == F.col("t_snapshot_date"))
               & (F.col("r_video_id") == F.col("t_video_id")), "full")
    aligned = j.select(
        F.coalesce("r_snapshot_date", "t_snapshot_date").alias("metric_date"),
        *[F.coalesce(f"r_{c}", f"t_{c}").alias(c) for c in ID_COLUMNS],
        F.coalesce("r_video_id", "t_video_id").alias("youtube_video_id"),
        F.col("r_views").alias("views"),
        *[F.col(f"t_{c}").alias(c) for c in (*TRAFFIC_BUCKETS, "other_views", "source_attributed_views")],
        F.col("r_subscribers_gained").alias("subscribers_gained"),
        F.col("r_average_view_percentage").alias("average_view_percentage"),
        F.col("r_average_view_duration_seconds").alias("average_view_duration_seconds"),
        F.greatest("r_fetched_at", "t_fetched_at").alias("effective_at"))
    kept = aligned.where(F.col("generated_video_id").isNotNull()
                         & F.col("owner_user_id").isNotNull() & F.col("brand_id").isNotNull())
    titles = dimension.select(F.col("generated_video_id").alias("_gid"), F.col("brand_id").alias("_bid"),
                              F.col("youtube_video_id").alias("_yid"), "generated_title")
    titled = kept.join(titles, (F.col("generated_video_id") == F.col("_gid"))
                       & (F.col("brand_id") == F.col("_bid"))
                       & (F.col("youtube_video_id") == F.col("_yid")), "left")
    titled = titled.withColumn("completeness_status",
                               feed_completeness(F.col("views"), F.col("source_attributed_views")))
    return titled.select(*INSIGHT_COLUMNS)


def video_traffic_mix(traffic: DataFrame) -> DataFrame:
    """Lifetime views per category and video, three exact rounded shares and a label."""
    cat = traffic.withColumn("_cat", traffic_category("traffic_source_type", TRAFFIC_CATEGORIES))
    aggs = [F.coalesce(F.sum(F.when(F.col("_cat") == c, F.col("views"))), F.lit(0)).cast("long").alias(o)
            for c, o in CATEGORY_OUTPUT.items()]
    mix = cat.groupBy("video_id").agg(F.sum("views").cast("long").alias("traffic_total"), *aggs)
    return add_shares(mix, "traffic_total").select(*MIX_COLUMNS)


def add_shares(df: DataFrame, total: str) -> DataFrame:
    t = F.col(total)
    out = df
    for name, part in (("algorithm_pct", "algorithm_views"), ("search_pct", "search_views"),
                       ("subscriber_pct", "subscriber_views")):
        out = out.withColumn(name, round_half_away_tenths(F.col(part) * 100, t))
    return out.withColumn("discovery_label",
                          discovery_label(F.col("algorithm_views"), F.col("search_views"),
                                          F.col("external_views"), t))


def video_weighted_retention(retention: DataFrame) -> DataFrame:
    """View-weighted retention and watch time (views > 5), subscribers, loops, tier."""
    means = weighted_mean(retention, ["video_id"],
                          {"average_view_percentage": "avg_retention_pct",
                           "average_view_duration_seconds": "avg_duration_sec"}, "views", 5)
    totals = retention.groupBy("video_id").agg(
        F.sum("subscribers_gained").cast("long").alias("total_subs_gained"),
        F.bool_or(F.col("average_view_percentage") > 100).alias("ever_looped"))
    return (means.join(totals, "video_id")
                 .withColumn("retention_tier", retention_tier(F.col("avg_retention_pct_tenths")))
                 .select("video_id", "avg_retention_pct", "avg_duration_sec", "total_subs_gained",
                         "ever_looped", "retention_tier"))


def video_performance_summary(videos: DataFrame, metrics: DataFrame, traffic: DataFrame,
                              retention: DataFrame) -> DataFrame:
    """Scorecard per raw published YouTube clip row (repeated rows repeat).

    Every input is reduced to one row per video before the joins, which keeps the
    joins free of fan-out beyond the clip rows themselves.
    """
    clips = (videos.where(F.col("youtube_video_id").isNotNull()
                          & (F.col("publish_status") == F.lit("published")))
                   .select("youtube_video_id", "generated_title",
                           F.coalesce("youtube_published_at", "planned_publish_at").alias("effective_publish_at"),
                           "brand_id", duration_from_plan("raw_plan_entry_json").alias("video_duration_sec")))
    latest = latest_with_count(metrics.where(F.col("channel_type") == F.lit("youtube")), ["video_id"],
                               "snapshot_date", "views", tiebreak=["views"], value_out="total_views",
                               count_out="days_with_data")
    mix = video_traffic_mix(traffic).drop("algorithm_pct", "search_pct", "subscriber_pct",
                                          "discovery_label")
    ret = video_weighted_retention(retention)
    j = (clips.join(latest.withColumnRenamed("video_id", "youtube_video_id"), "youtube_video_id", "left")
              .join(mix.withColumnRenamed("video_id", "youtube_video_id"), "youtube_video_id", "left")
              .join(ret.withColumnRenamed("video_id", "youtube_video_id"), "youtube_video_id", "left"))
    j = j.withColumn("total_views", F.coalesce("total_views", F.lit(0)).cast("long"))
    for c in CATEGORY_OUTPUT.values():
        j = j.withColumn(c, F.coalesce(c, F.lit(0)).cast("long"))
    j = (add_shares(j, "traffic_total")
         .withColumn("ever_looped", F.coalesce("ever_looped", F.lit(False)))
         .withColumn("days_with_data", F.coalesce("days_with_data", F.lit(0)).cast("long")))
    return j.select(*SUMMARY_COLUMNS)


def loop_video_report(retention: DataFrame) -> DataFrame:
    """YouTube clips that loop: loop days, first loop day, peak and measured days."""
    pct = F.col("average_view_percentage")
    agg = retention.groupBy("video_id").agg(
        F.count_distinct(F.when(pct > 100, F.col("snapshot_date"))).alias("loop_days"),
        F.min(F.when(pct > 100, F.col("snapshot_date"))).alias("first_loop_date"),
        F.max(pct).alias("peak_percentage"),
        F.count_distinct(F.when(pct.isNotNull(), F.col("snapshot_date"))).alias("days_measured"))
    return agg.where(F.col("loop_days") > 0)


def views_source_reconcile(traffic: DataFrame, retention: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Traffic total, retention views and the lifetime counter per day and YouTube video."""
    t = traffic.groupBy(*DAY_VIDEO).agg(F.sum("views").cast("long").alias("traffic_views"))
    r = retention.groupBy(*DAY_VIDEO).agg(F.max("views").cast("long").alias("retention_views"))
    yt = snapshots.where(F.col("channel_type") == F.lit("youtube")).select(
        "snapshot_date", "video_id", "effective_at", "views")
    latest = latest_per_key(yt, DAY_VIDEO, [F.col("effective_at").desc_nulls_last(),
                                            F.col("views").desc_nulls_last()], tiebreak=False)
    latest = latest.select(*DAY_VIDEO, F.col("views").alias("lifetime_views"))
    both = t.join(r, DAY_VIDEO, "full").join(latest, DAY_VIDEO, "left")
    return both.select(*DAY_VIDEO, "traffic_views", "retention_views", "lifetime_views",
                       (F.col("traffic_views") - F.col("retention_views")).alias("traffic_minus_retention"))


def insights_completeness_daily(insights: DataFrame) -> DataFrame:
    """Share of clip-days complete, partial or pending per brand and day."""
    s = F.col("completeness_status")
    agg = insights.groupBy("brand_id", "metric_date").agg(
        F.count(F.lit(1)).alias("clips"),
        F.count(F.when(s == "complete", 1)).alias("complete"),
        F.count(F.when(s == "partial", 1)).alias("partial"),
        F.count(F.when(s == "pending", 1)).alias("pending"))
    return agg.withColumn("complete_share", safe_ratio("complete", "clips"))


def discovery_retention_matrix(summary: DataFrame) -> DataFrame:
    """Clips, loops, views and mean retention per brand, discovery label and tier."""
    return summary.groupBy("brand_id", "discovery_label", "retention_tier").agg(
        F.count(F.lit(1)).alias("clips"),
        F.count(F.when(F.col("ever_looped"), 1)).alias("looped"),
        F.sum("total_views").cast("long").alias("total_views"),
        F.avg("avg_retention_pct").cast("double").alias("mean_retention_pct"))


REFETCH_DAYS = 30  # most days that one request for analytics covers


def analytics_refetch_plan(traffic: DataFrame, retention: DataFrame, window_days: int = REFETCH_DAYS) -> DataFrame:
    """Date windows in which one analytics feed has views for a clip-day that the other lacks.

    Per brand and lacking feed, days with such a clip-day are joined into runs of consecutive dates, and
    every run is cut from its first day into windows of ``window_days``. Clip-days are summed to
    days first, so the ordered part is as short as the calendar.
    """
    t = traffic.groupBy(*DAY_VIDEO).agg(F.sum("views").alias("traffic"), F.lit(True).alias("_t"),
                                        F.max("brand_id").alias("_tb"))
    r = retention.groupBy(*DAY_VIDEO).agg(F.max("views").alias("retention"), F.lit(True).alias("_r"),
                                          F.max("brand_id").alias("_rb"))
    both = t.join(r, DAY_VIDEO, "full").withColumn("_brand", F.greatest("_tb", "_rb"))
    brands = both.groupBy("video_id").agg(F.max("_brand").alias("brand_id"))
    feed = (F.when(F.col("_t").isNull() & (F.col("retention") > 0), "traffic")
             .when(F.col("_r").isNull() & (F.col("traffic") > 0), "retention"))
    missing = both.select(*DAY_VIDEO, feed.alias("feed"), F.coalesce("retention", "traffic").alias("views")).where(
        F.col("feed").isNotNull())
    days = missing.join(brands, "video_id").groupBy("brand_id", "feed", "snapshot_date").agg(
        F.count("*").alias("clip_days"), F.sum("views").alias("views"))
    by_day = Window.partitionBy("brand_id", "feed").orderBy("snapshot_date")
    # Within a run of consecutive dates, date and row number grow alike.
    run = F.date_sub("snapshot_date", F.row_number().over(by_day))
    runs = days.withColumn("_run", run)
    first = F.min("snapshot_date").over(Window.partitionBy("brand_id", "feed", "_run"))
    return runs.withColumn("_window", F.floor(F.datediff("snapshot_date", first) / window_days)).groupBy(
        "brand_id", "feed", "_run", "_window").agg(
        F.min("snapshot_date").alias("window_start"), F.max("snapshot_date").alias("window_end"),
        F.sum("clip_days").alias("missing_clip_days"), F.sum("views").cast("long").alias("known_views")).drop(
        "_run", "_window")


def retention_by_traffic_source(traffic: DataFrame, retention: DataFrame) -> DataFrame:
    """Retention and watch time by brand and traffic category, weighted by the category's views.

    A day's retention is shared by all sources of that day; days with five views or fewer are left
    out. Means are exact before they are rounded.
    """
    days = retention.where(F.col("views") > 5).select(
        *DAY_VIDEO, F.col("brand_id").alias("_brand"), "average_view_percentage", "average_view_duration_seconds")
    rows = traffic.select(*DAY_VIDEO, "brand_id", F.col("views").alias("source_views"),
                          traffic_category("traffic_source_type").alias("source_category")).join(days, DAY_VIDEO)

    def sums(value: str) -> list:
        return [F.sum(F.col(value) * F.col("source_views").cast("decimal(12,0)")),
                F.sum(F.when(F.col(value).isNotNull(), F.col("source_views")))]

    pct, sec = sums("average_view_percentage"), sums("average_view_duration_seconds")
    return rows.groupBy(F.coalesce("_brand", "brand_id").alias("brand_id"), "source_category").agg(
        F.count_distinct("video_id").alias("clips"),
        F.coalesce(F.sum("source_views"), F.lit(0)).cast("long").alias("source_views"),
        pct[0].alias("_pn"), pct[1].alias("_pd"), sec[0].alias("_sn"), sec[1].alias("_sd")).select(
        "brand_id", "source_category", "clips", "source_views",
        round_half_away_tenths("_pn", "_pd").alias("avg_retention_pct"),
        round_half_away_tenths("_sn", "_sd").alias("avg_duration_sec"))


def approx_retention_quantiles(retention: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of daily view percentage per brand.

    ``percentile_approx`` keeps a bounded sketch per brand and merges sketches
    map-side; with ``accuracy`` 1000 the rank error is at most 0.1% of the rows,
    ten times inside the 1% the report allows. The values returned are values of
    the group.
    """
    rows = retention.where(F.col("brand_id").isNotNull() & F.col("average_view_percentage").isNotNull())
    q = F.percentile_approx(F.col("average_view_percentage").cast("double"), [0.5, 0.9], accuracy)
    agg = rows.groupBy("brand_id").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
    return agg.select("brand_id", "row_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def retention_by_age(retention: DataFrame, dimension: DataFrame) -> DataFrame:
    """View-weighted retention by days since the planned publish date, per brand.

    Retention rows join the current published YouTube clip versions by YouTube id
    (one clip per id: the newest version wins), so no day is counted twice.
    The mean uses days with more than five views, exactly rounded to 0.1.
    """
    clips = dimension.where(F.col("youtube_video_id").isNotNull()
                            & (F.col("publish_status") == F.lit("published"))
                            & F.col("planned_publish_at").isNotNull())
    one = latest_per_key(clips, ["youtube_video_id"],
                         [F.col("updated_at").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
                          F.col("generated_video_id").asc()], tiebreak=False)
    aged = (retention.join(one.select(F.col("youtube_video_id").alias("video_id"),
                                      F.col("brand_id").alias("clip_brand_id"),
                                      F.to_date("planned_publish_at").alias("publish_date")),
                           "video_id", "inner")
                     .withColumn("days_since_publish",
                                 F.datediff("snapshot_date", "publish_date").cast("int"))
                     .where(F.col("days_since_publish") >= 0))
    num, den = weighted_sums("average_view_percentage", "views", 5)
    agg = (aged.groupBy(F.col("clip_brand_id").alias("brand_id"), "days_since_publish")
               .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("video_id").alias("videos"),
                    num.alias("_n"), den.alias("_d")))
    return agg.select("brand_id", "days_since_publish", "row_count", "videos",
                      round_half_away_tenths(F.col("_n"), F.col("_d")).alias("avg_retention_pct"))


# ---------------------------------------------------------------- jobs

def build_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    retention, traffic, videos = load(spark, source_dir, "yt_video_retention", "yt_traffic_sources",
                                      "generated_videos")
    return youtube_insights_daily(retention, traffic, video_dimension(videos))


def build_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    videos, snaps, traffic, retention = load(spark, source_dir, "generated_videos", "video_snapshots",
                                             "yt_traffic_sources", "yt_video_retention")
    return video_performance_summary(videos, daily_metrics(snaps), traffic, retention)


def run_youtube_insights_daily(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Retention beside traffic buckets per day and YouTube clip."""
    return write_table(build_insights(spark, source_dir), "youtube_insights_daily", target)


def run_video_performance_summary(spark: SparkSession, source_dir: str,
                                  target: str | None = None) -> DataFrame:
    """Scorecard per raw published YouTube clip row (repeated rows repeat)."""
    return write_table(build_summary(spark, source_dir), "video_performance_summary", target)


def run_traffic_daily_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views per day and video in six named buckets, the rest, and a total."""
    return traffic_daily_pivot(load(spark, source_dir, "yt_traffic_sources"))


def run_retention_daily_collapse(spark: SparkSession, source_dir: str) -> DataFrame:
    """One retention row per day and video by column-wise maxima, plus a loop flag."""
    return retention_daily_collapse(load(spark, source_dir, "yt_video_retention"))


def run_video_traffic_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime views per category and video, three exact rounded shares and a label."""
    return video_traffic_mix(load(spark, source_dir, "yt_traffic_sources"))


def run_video_weighted_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """View-weighted retention and watch time (views > 5), subscribers, loops, tier."""
    return video_weighted_retention(load(spark, source_dir, "yt_video_retention"))


def run_loop_video_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """YouTube clips that loop: loop days, first loop day, peak and measured days."""
    return loop_video_report(load(spark, source_dir, "yt_video_retention"))


def run_views_source_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic total, retention views and the lifetime counter per day and YouTube video."""
    traffic, retention, snaps = load(spark, source_dir, "yt_traffic_sources", "yt_video_retention",
                                     "video_snapshots")
    return views_source_reconcile(traffic, retention, snaps)


def run_insights_completeness_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of clip-days complete, partial or pending per brand and day."""
    return insights_completeness_daily(build_insights(spark, source_dir))


def run_discovery_retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clips, loops, views and mean retention per brand, discovery label and tier."""
    return discovery_retention_matrix(build_summary(spark, source_dir))


def run_approx_retention_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily view percentage per brand."""
    return approx_retention_quantiles(load(spark, source_dir, "yt_video_retention"))


def run_retention_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """View-weighted retention by days since the planned publish date, per brand."""
    retention, videos = load(spark, source_dir, "yt_video_retention", "generated_videos")
    return retention_by_age(retention, video_dimension(videos))


def run_analytics_refetch_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date windows of YouTube analytics to fetch again, per brand and feed."""
    return analytics_refetch_plan(*load(spark, source_dir, "yt_traffic_sources", "yt_video_retention"))


def run_retention_by_traffic_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well clips are watched by where their viewers come from."""
    return retention_by_traffic_source(*load(spark, source_dir, "yt_traffic_sources", "yt_video_retention"))
