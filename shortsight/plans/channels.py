"""Channel-level tables: subscriber growth, weekly growth, content-type views and
the clip-versus-channel subscriber reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.functions.columns import first_non_null, week_start
from shortsight.functions.labels import CONTENT_TYPES
from shortsight.operators.aggregate import pivot_sums
from shortsight.operators.dedup import latest_per_key
from shortsight.operators.series import reported_or_derived_delta
from shortsight.plans.common import load, write_table

GROWTH_COLUMNS = [
    "snapshot_date", "channel_type", "channel_id", "channel_name", "brand_id", "stats_source",
    "subscriber_count", "subscribers_gained", "subscribers_lost", "subscribers_net",
    "prev_subscriber_count", "daily_subscriber_delta",
]
CONTENT_TYPE_COLUMNS = ["brand_id", "owner_user_id", "channel_id", "metric_date", *CONTENT_TYPES,
                        "effective_at"]


def growth_read_order() -> list:
    """Reading order of the growth table: newest day first, then platform and channel name."""
    return [F.col("snapshot_date").desc_nulls_first(), F.col("channel_type").asc_nulls_last(),
            F.col("channel_name").asc_nulls_last()]


def channel_daily_growth(subscribers: DataFrame) -> DataFrame:
    """Subscriber level (exact, plain, rounded) and change per channel and row.

    Series are platform channels, not brands. Rows sharing a day are ordered by
    collection time and then values, so their previous level is reproducible.
    """
    rows = subscribers.withColumn(
        "subscriber_count", first_non_null(["subscriber_count_exact", "subscriber_count",
                                            "subscriber_count_api_rounded"]))
    order = ["snapshot_date", "effective_at", "subscriber_count", "subscribers_net",
             "subscribers_gained", "subscribers_lost", "stats_source", "channel_name", "brand_id"]
    growth = reported_or_derived_delta(rows, ["channel_type", "channel_id"], order,
                                       "subscriber_count", "subscribers_net",
                                       "prev_subscriber_count", "daily_subscriber_delta")
    return growth.select(*GROWTH_COLUMNS)


def order_growth_feed(growth: DataFrame) -> DataFrame:
    """The reading order of the growth table (a range-partitioned global sort)."""
    return growth.orderBy(*growth_read_order())


def channel_growth_weekly(growth: DataFrame) -> DataFrame:
    """Opening and closing level and net change per channel and Monday week."""
    rows = growth.where(F.col("subscriber_count").isNotNull()).withColumn(
        "week_start", week_start("snapshot_date"))
    agg = rows.groupBy("channel_type", "channel_id", "week_start").agg(
        F.min(F.struct(F.col("snapshot_date"), (-F.col("subscriber_count")).alias("neg"))).alias("_open"),
        F.max(F.struct("snapshot_date", "subscriber_count")).alias("_close"),
        F.count_distinct("snapshot_date").alias("days"),
        F.max("brand_id").alias("brand_id"))
    opening = -F.col("_open.neg")
    closing = F.col("_close.subscriber_count")
    return agg.select("channel_type", "channel_id", "week_start", "brand_id",
                      opening.alias("opening_level"), closing.alias("closing_level"),
                      (closing - opening).alias("net_change"), "days")


def brand_content_type_daily(content_types: DataFrame) -> DataFrame:
    """Views by content type per brand and Pacific day, from the latest fetch.

    Types compare upper-cased. Per type the latest fetch wins, a NULL fetch time
    counting as latest, then the greatest channel id (NULL first).
    """
    rows = content_types.withColumn("_type", F.upper("creator_content_type"))
    kept = latest_per_key(rows, ["brand_id", "metric_date", "_type"],
                          [F.col("fetched_at").desc_nulls_first(), F.col("channel_id").desc_nulls_first(),
                           F.col("views").desc_nulls_last(), F.col("owner_user_id").desc_nulls_last()],
                          tiebreak=False)
    extra = [F.max("owner_user_id").alias("owner_user_id"), F.max("channel_id").alias("channel_id"),
             F.max("fetched_at").alias("effective_at")]
    pivot = pivot_sums(kept, ["brand_id", "metric_date"], "_type", "views", CONTENT_TYPES,
                       default=F.lit(0), extra=extra)
    return pivot.select(*[F.col(c).cast("long") if c in CONTENT_TYPES else F.col(c)
                          for c in CONTENT_TYPE_COLUMNS])


def subscriber_gain_reconcile(retention: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Subscribers gained by clips versus the channel's reported gain, per brand and day."""
    clips = (retention.where(F.col("brand_id").isNotNull())
                      .groupBy("brand_id", "snapshot_date")
                      .agg(F.sum("subscribers_gained").cast("long").alias("clip_subscribers_gained")))
    yt = subscribers.where((F.col("channel_type") == F.lit("youtube")) & F.col("brand_id").isNotNull())
    latest = latest_per_key(yt.select("brand_id", "channel_id", "snapshot_date", "effective_at",
                                      "subscribers_gained"),
                            ["channel_id", "snapshot_date"],
                            [F.col("effective_at").desc_nulls_last(),
                             F.col("subscribers_gained").desc_nulls_last()], tiebreak=True)
    channel = (latest.groupBy("brand_id", "snapshot_date")
                     .agg(F.sum("subscribers_gained").cast("long").alias("channel_subscribers_gained")))
    both = clips.join(channel, ["brand_id", "snapshot_date"], "full")
    return both.select("brand_id", "snapshot_date", "clip_subscribers_gained",
                       "channel_subscribers_gained",
                       (F.col("channel_subscribers_gained") - F.col("clip_subscribers_gained"))
                       .alias("difference"))


def content_type_mix_weekly(mart: DataFrame) -> DataFrame:
    """Weekly shorts, on-demand and live views per brand and their shares of the
    three together (NULL shares for a week without views)."""
    weekly = (mart.withColumn("week_start", week_start("metric_date"))
                  .groupBy("brand_id", "week_start")
                  .agg(F.count(F.lit(1)).alias("days"),
                       *[F.sum(c).cast("long").alias(c) for c in CONTENT_TYPES]))
    total = sum((F.col(c) for c in CONTENT_TYPES), F.lit(0))
    return weekly.select("brand_id", "week_start", "days", *CONTENT_TYPES,
                         *[F.when(total != 0, F.col(c).cast("double") / total.cast("double"))
                           .alias(c.replace("_views", "_share")) for c in CONTENT_TYPES])


# ---------------------------------------------------------------- jobs

def run_channel_daily_growth(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Writes the growth table range-sorted for reading and returns it in that order."""
    growth = channel_daily_growth(load(spark, source_dir, "channel_subscribers"))
    return order_growth_feed(write_table(order_growth_feed(growth), "channel_daily_growth", target))


def run_channel_growth_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening and closing level and net change per channel and Monday week."""
    return channel_growth_weekly(channel_daily_growth(load(spark, source_dir, "channel_subscribers")))


def run_brand_content_type_daily(spark: SparkSession, source_dir: str,
                                 target: str | None = None) -> DataFrame:
    """Views by content type per brand and Pacific day, from the latest fetch."""
    mart = brand_content_type_daily(load(spark, source_dir, "yt_content_types"))
    return write_table(mart, "brand_content_type_daily", target)


def run_subscriber_gain_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers gained by clips versus the channel's reported gain, per brand and day."""
    retention, subs = load(spark, source_dir, "yt_video_retention", "channel_subscribers")
    return subscriber_gain_reconcile(retention, subs)


def run_channel_content_type_mix_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly shorts, on-demand and live views per brand and their shares."""
    return content_type_mix_weekly(brand_content_type_daily(load(spark, source_dir, "yt_content_types")))
