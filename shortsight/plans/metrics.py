"""Per-snapshot daily metrics, signed deltas and the YouTube lifecycle by clip age,
with their restartable incremental loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.functions.columns import add_engagement, instagram_views, safe_ratio
from shortsight.operators.series import counter_deltas
from shortsight.operators.state import PartitionedTable, in_values, incremental_slice, latest_mark
from shortsight.plans.common import load, write_table
from shortsight.session import new_run_folder
from shortsight.sources.schemas import struct_of

METRIC_COLUMNS = [
    "snapshot_date", "brand_id", "channel_type", "video_id", "impressions", "views", "comments",
    "likes", "shares", "reach", "saved", "stats_source", "primary_exposure", "engagement_count",
    "engagement_rate",
]
METRICS_SCHEMA = struct_of([
    ("snapshot_date", "date"), ("brand_id", "string"), ("channel_type", "string"),
    ("video_id", "string"), ("impressions", "bigint"), ("views", "bigint"),
    ("comments", "bigint"), ("likes", "bigint"), ("shares", "bigint"), ("reach", "bigint"),
    ("saved", "bigint"), ("stats_source", "string"), ("primary_exposure", "bigint"),
    ("engagement_count", "bigint"), ("engagement_rate", "double")
])
METRICS_KEY = ["snapshot_date", "brand_id", "channel_type", "video_id"]
SERIES_KEY = ["brand_id", "channel_type", "video_id"]
DELTA_METRICS = ["views", "likes", "comments", "shares", "reach", "saved"]
DELTA_COLUMNS = ["snapshot_date", "brand_id", "channel_type", "video_id", *DELTA_METRICS]
LIFECYCLE_COLUMNS = ["video_id", "snapshot_date", "publish_date", "days_since_publish",
                     "daily_views", "brand_id"]
LIFECYCLE_SCHEMA = struct_of([
    ("video_id", "string"), ("snapshot_date", "date"), ("publish_date", "date"),
    ("days_since_publish", "int"), ("daily_views", "bigint"), ("brand_id", "string")
])
LIFECYCLE_KEY = ["video_id", "snapshot_date"]
DEFAULT_CUTOFF = dt.date(2026, 2, 15)


def daily_metrics(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot row (repeats kept): counters, exposure and engagement.

    Instagram views fall back to impressions; engagement is NULL if any part is.
    """
    rows = (snapshots.withColumn("views", instagram_views())
                     .withColumn("primary_exposure", F.col("views")))
    return add_engagement(rows).select(*METRIC_COLUMNS)


# Series order, each ascending with NULLs last: day, then the counters, so tied days
# resolve the same way everywhere; rows equal in all of these give equal deltas anyway.
DELTA_ORDER = ["snapshot_date", *DELTA_METRICS, "impressions", "stats_source"]


def daily_deltas(metrics: DataFrame) -> DataFrame:
    """Signed change of six counters against the previous row of the same brand,
    platform and video (NULL keys form their own series)."""
    return counter_deltas(metrics.select(*SERIES_KEY, *DELTA_ORDER), SERIES_KEY, DELTA_ORDER,
                          DELTA_METRICS).select(*DELTA_COLUMNS)


def deltas_since(metrics: DataFrame, start: dt.date) -> DataFrame:
    """Daily deltas of the rows dated on or after ``start``, equal to those of the
    full build, without sorting the older history.

    The previous row of a series' first recent row is its greatest older row in
    the series order; a ``max`` over an order-preserving struct finds it with one
    map-side-combined aggregate, and only those rows join the recent ones.
    """
    cols = [*SERIES_KEY, *DELTA_ORDER]
    recent = metrics.where(F.col("snapshot_date") >= F.lit(start)).select(*cols)
    older = metrics.where(F.col("snapshot_date") < F.lit(start))
    # Ascending with NULLs last: an is-NULL flag before each value makes NULL the greatest.
    ordered = F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c)
                         for c in DELTA_ORDER])
    last_older = (older.groupBy(*SERIES_KEY).agg(F.max(ordered).alias("_last"))
                       .select(*SERIES_KEY, *[F.col(f"_last.{c}.v").alias(c) for c in DELTA_ORDER]))
    # Older rows are dated before ``start``, so they sort before every recent row.
    rows = (recent.withColumn("_earlier", F.lit(False))
                  .unionByName(last_older.withColumn("_earlier", F.lit(True))))
    deltas = counter_deltas(rows, SERIES_KEY, DELTA_ORDER, DELTA_METRICS)
    return deltas.where(~F.col("_earlier")).select(*DELTA_COLUMNS)


def lifecycle_rows(deltas: DataFrame, videos: DataFrame) -> DataFrame:
    """YouTube deltas by days since the clip's planned publish date (no zone change).

    Joins raw clip rows, so a YouTube id held by k published rows yields k copies.
    """
    clips = (videos.where(F.col("youtube_video_id").isNotNull()
                          & (F.col("publish_status") == F.lit("published"))
                          & F.col("planned_publish_at").isNotNull())
                   .select("youtube_video_id", F.to_date("planned_publish_at").alias("publish_date")))
    yt = deltas.where(F.col("channel_type") == F.lit("youtube"))
    joined = yt.join(clips, yt["video_id"] == clips["youtube_video_id"], "inner")
    return (joined.withColumn("days_since_publish",
                              F.datediff("snapshot_date", "publish_date").cast("int"))
                  .where(F.col("days_since_publish") >= 0)
                  .select("video_id", "snapshot_date", "publish_date", "days_since_publish",
                          F.col("views").alias("daily_views"), "brand_id"))


def video_lifecycle(metrics: DataFrame, videos: DataFrame) -> DataFrame:
    """The lifecycle from daily metrics; other platforms are left out before any delta is made."""
    youtube = metrics.where(F.col("channel_type") == F.lit("youtube"))
    return lifecycle_rows(daily_deltas(youtube), videos)


def platform_engagement_daily(metrics: DataFrame) -> DataFrame:
    """Pooled engagement rate per brand, platform and day."""
    rows = metrics.where(F.col("engagement_count").isNotNull() & F.col("primary_exposure").isNotNull())
    agg = (rows.groupBy("brand_id", "channel_type", "snapshot_date")
               .agg(F.count(F.lit(1)).alias("row_count"),
                    F.sum("engagement_count").alias("engagement"),
                    F.sum("primary_exposure").alias("exposure")))
    return agg.withColumn("pooled_rate", safe_ratio("engagement", "exposure"))


def late_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Rows collected more than a day after the day they are dated."""
    lag = F.datediff(F.to_date("effective_at"), F.col("snapshot_date")).cast("int")
    return (snapshots.where(F.col("snapshot_date").isNotNull() & F.col("effective_at").isNotNull())
                     .withColumn("lag_days", lag).where(F.col("lag_days") > 1)
                     .select("snapshot_date", "effective_at", "channel_type", "video_id",
                             "brand_id", "views", "lag_days"))


def lifecycle_age_curve(lifecycle: DataFrame) -> DataFrame:
    """Mean YouTube view change by clip age, per brand."""
    dv = F.col("daily_views")
    agg = (lifecycle.groupBy("brand_id", "days_since_publish")
                    .agg(F.count(F.lit(1)).alias("row_count"),
                         F.count_distinct(F.when(dv.isNotNull(), F.col("video_id"))).alias("videos"),
                         F.sum(dv).alias("total_views"),
                         F.count(dv).alias("_n")))
    return (agg.withColumn("mean_daily_views", safe_ratio("total_views", "_n"))
               .drop("_n"))


# ---------------------------------------------------------------- incremental loads

def load_metrics_incrementally(table: PartitionedTable, snapshots: DataFrame, staging: str,
                               lookback_days: int = 0) -> None:
    """One restartable run: reload from the stored latest day and replace by key."""
    table.recover(staging)
    batch, _ = incremental_slice(daily_metrics(snapshots), table.read(), "snapshot_date",
                                 lookback_days)
    table.upsert(batch, METRICS_KEY, staging)


def load_lifecycle_incrementally(table: PartitionedTable, snapshots: DataFrame,
                                 videos: DataFrame, staging: str, lookback_days: int = 3) -> None:
    """One restartable lifecycle run reprocessing the last ``lookback_days`` stored days.

    Only the reloaded days are sorted: each series contributes its last older row
    as the baseline of its first reloaded delta.
    """
    table.recover(staging)
    youtube = daily_metrics(snapshots).where(F.col("channel_type") == F.lit("youtube"))
    stored = table.read()
    mark = latest_mark(stored, "snapshot_date")
    if mark is None:
        table.upsert(lifecycle_rows(daily_deltas(youtube), videos), LIFECYCLE_KEY, staging)
        return
    start = mark - dt.timedelta(days=lookback_days)
    table.upsert(lifecycle_rows(deltas_since(youtube, start), videos), LIFECYCLE_KEY, staging)


def drifted_days(stored: DataFrame, source: DataFrame) -> list[dt.date | None]:
    """Days on which two metrics tables differ, from a row count and two hash sums per day; no row is
    shuffled. A NULL date is a day too."""
    def sums(df: DataFrame, sign: int) -> DataFrame:
        hashes = [F.sum(F.xxhash64(F.lit(seed), *METRIC_COLUMNS).cast("decimal(20,0)") * sign).alias(f"h{seed}")
                  for seed in (1, 2)]
        return df.groupBy("snapshot_date").agg(F.sum(F.lit(sign)).alias("rows"), *hashes)

    both = sums(stored, 1).unionByName(sums(source, -1)).groupBy("snapshot_date").agg(
        *[F.sum(c).alias(c) for c in ("rows", "h1", "h2")])
    return [r[0] for r in both.where("rows != 0 or h1 != 0 or h2 != 0").select("snapshot_date").collect()]


def metrics_drift(stored: DataFrame, source: DataFrame, days: list[dt.date | None]) -> DataFrame:
    """Per day of ``days`` that differs: its rows on both sides, those the stored table lacks and those
    only it has. Whole rows are compared and repeats counted."""
    wanted = in_values(F.col("snapshot_date"), days)
    if wanted is None:
        wanted = F.lit(False)
    tagged = [df.where(wanted).select(*METRIC_COLUMNS, F.lit(own).alias("_stored"), F.lit(1 - own).alias("_source"))
              for df, own in ((stored, 1), (source, 0))]
    rows = tagged[0].unionByName(tagged[1]).groupBy(*METRIC_COLUMNS).agg(
        F.sum("_stored").alias("stored"), F.sum("_source").alias("source"))
    out = rows.groupBy("snapshot_date").agg(
        F.sum("stored").alias("stored_rows"), F.sum("source").alias("source_rows"),
        F.sum(F.greatest(F.col("source") - F.col("stored"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("stored") - F.col("source"), F.lit(0))).alias("surplus_rows"))
    return out.where("missing_rows > 0 or surplus_rows > 0")


def repair_metrics(table: PartitionedTable, snapshots: DataFrame, staging: str) -> DataFrame:
    """Replaces the days of the stored metrics that differ from a full build, and reports them.

    A repair that stopped is finished first, so running it again loses no day.
    """
    table.recover(staging)
    source = daily_metrics(snapshots)
    days = drifted_days(table.read(), source)
    report = write_table(metrics_drift(table.read(), source, days), "daily_metrics_repair")
    table.replace_partitions(source, days, staging)
    return report


# ---------------------------------------------------------------- jobs

def run_daily_metrics_repair(spark: SparkSession, source_dir: str, cutoff: dt.date = DEFAULT_CUTOFF,
                             folder: str | None = None) -> DataFrame:
    """Loads the metrics incrementally, as snapshots arrived by ``cutoff`` and after it, then finds and
    reloads the days that such loads miss: snapshots that came late for days already passed."""
    snaps = load(spark, source_dir, "video_snapshots")
    folder = folder or new_run_folder(spark, "daily_metrics_repair")
    table = PartitionedTable(spark, f"{folder}/table", "snapshot_date", METRICS_SCHEMA)
    arrived = F.coalesce(F.to_date("effective_at"), F.col("snapshot_date"))
    table.replace(daily_metrics(snaps.where(arrived <= F.lit(cutoff))))
    load_metrics_incrementally(table, snaps, f"{folder}/staging-load")
    return repair_metrics(table, snaps, f"{folder}/staging-repair")


def run_video_daily_metrics(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Full build of the daily metrics table."""
    return write_table(daily_metrics(load(spark, source_dir, "video_snapshots")),
                       "video_daily_metrics", target)


def run_video_daily_metrics_incremental(spark: SparkSession, source_dir: str,
                                        cutoff: dt.date = DEFAULT_CUTOFF,
                                        folder: str | None = None) -> DataFrame:
    """Run 1 loads days up to ``cutoff``; run 2 reloads from the stored latest day."""
    snaps = load(spark, source_dir, "video_snapshots")
    folder = folder or new_run_folder(spark, "video_daily_metrics_incremental")
    table = PartitionedTable(spark, f"{folder}/table", "snapshot_date", METRICS_SCHEMA)
    table.replace(daily_metrics(snaps.where(F.col("snapshot_date") <= F.lit(cutoff))))
    load_metrics_incrementally(table, snaps, f"{folder}/staging-1")
    return table.read()


def run_video_daily_deltas(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Builds the signed daily deltas of six counters and replaces their table."""
    metrics = daily_metrics(load(spark, source_dir, "video_snapshots"))
    return write_table(daily_deltas(metrics), "video_daily_deltas", target)


def run_video_lifecycle(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Builds the YouTube lifecycle by clip age and replaces its table."""
    snaps, videos = load(spark, source_dir, "video_snapshots", "generated_videos")
    rows = video_lifecycle(daily_metrics(snaps), videos)
    return write_table(rows, "video_lifecycle", target)


def run_video_lifecycle_incremental(spark: SparkSession, source_dir: str,
                                    cutoff: dt.date = DEFAULT_CUTOFF,
                                    folder: str | None = None) -> DataFrame:
    """Run 1 stores lifecycle rows up to ``cutoff``; run 2 reloads the last three
    stored days and everything after them."""
    snaps, videos = load(spark, source_dir, "video_snapshots", "generated_videos")
    folder = folder or new_run_folder(spark, "video_lifecycle_incremental")
    table = PartitionedTable(spark, f"{folder}/table", "snapshot_date", LIFECYCLE_SCHEMA)
    rows = video_lifecycle(daily_metrics(snaps), videos)
    table.replace(rows.where(F.col("snapshot_date") <= F.lit(cutoff)))
    load_lifecycle_incrementally(table, snaps, videos, f"{folder}/staging-1")
    return table.read()


def run_daily_metrics_replay_check(spark: SparkSession, source_dir: str,
                                   cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Rows whose multiplicity differs between a replayed incremental load and the
    full build over the same days; empty means the replay is idempotent."""
    snaps = load(spark, source_dir, "video_snapshots")
    folder = new_run_folder(spark, "daily_metrics_replay_check")
    table = PartitionedTable(spark, f"{folder}/table", "snapshot_date", METRICS_SCHEMA)
    table.replace(daily_metrics(snaps.where(F.col("snapshot_date") <= F.lit(cutoff))))
    mark = table.read().agg(F.max("snapshot_date")).first()[0]
    for i in range(3):
        load_metrics_incrementally(table, snaps, f"{folder}/staging-{i}")
    full = daily_metrics(snaps)
    if mark is not None:
        full = full.where((F.col("snapshot_date") <= F.lit(cutoff)) | (F.col("snapshot_date") >= F.lit(mark)))
    else:
        full = full.where(F.col("snapshot_date") <= F.lit(cutoff))
    return multiset_difference(table.read(), full, METRICS_KEY, "incremental_count", "full_count")


def multiset_difference(left: DataFrame, right: DataFrame, key_cols: list[str],
                        left_count: str, right_count: str) -> DataFrame:
    """Distinct whole rows whose counts differ between two tables (NULL-safe)."""
    cols = left.columns
    lc = left.groupBy(*cols).agg(F.count(F.lit(1)).alias(left_count))
    rc = right.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(right_count))
    rc = rc.select(*[F.col(c).alias(f"_r_{c}") for c in cols], right_count)
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    joined = lc.join(rc, cond, "full")
    out = joined.select(
        *[F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) for c in key_cols],
        F.coalesce(F.col(left_count), F.lit(0)).cast("long").alias(left_count),
        F.coalesce(F.col(right_count), F.lit(0)).cast("long").alias(right_count))
    return out.where(F.col(left_count) != F.col(right_count))


def run_platform_engagement_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled engagement rate per brand, platform and day."""
    return platform_engagement_daily(daily_metrics(load(spark, source_dir, "video_snapshots")))


def run_late_snapshot_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows collected more than a day after the day they are dated."""
    return late_snapshot_rows(load(spark, source_dir, "video_snapshots"))


def run_lifecycle_age_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean YouTube view change by clip age, per brand."""
    snaps, videos = load(spark, source_dir, "video_snapshots", "generated_videos")
    return lifecycle_age_curve(video_lifecycle(daily_metrics(snaps), videos))
