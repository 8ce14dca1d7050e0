"""How clips do by age: forecasts, comparison with peers of equal age, and how long they keep gaining."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortsight.functions.columns import safe_ratio, week_start
from shortsight.functions.labels import PLATFORMS
from shortsight.operators.series import forward_fill
from shortsight.plans.common import load, write_table
from shortsight.plans.gains import SERIES, build_short_daily_gains, observed_daily_gains, pacific_daily_snapshots
from shortsight.plans.videos import published_platform_catalog, video_dimension

FORECAST_FROM = dt.date(2026, 2, 1)
EARLY_DAYS, TARGET_DAY = 7, 30
#: Fewer publications than this teach the median growth only, not a model of it.
LEAST_TO_FIT = 50


def views_by_age(gains: DataFrame) -> DataFrame:
    """Lifetime views per publication and day with the last observed value carried forward, and the
    publication's age that day; days before the first observation are left out."""
    filled = forward_fill(gains, SERIES, [F.col("metric_date").asc()], {"lifetime_views": "views"})
    return filled.where(F.col("views").isNotNull()).select(
        *SERIES, "platform_publish_date", "metric_date", "views",
        F.datediff("metric_date", "platform_publish_date").alias("age_days"))


# ---------------------------------------------------------------- forecast

def forecast_views(by_age: DataFrame, start: dt.date = FORECAST_FROM) -> DataFrame:
    """Views 30 days after going live for publications from ``start`` on, from their first week.

    The model is a linear regression of log growth from day 7 to day 30 on how the first week went. It
    learns only from publications whose day 30 lies before ``start``, so nothing that happens later can
    change a forecast.
    """
    on_day = {f"views_{k}": F.max(F.when(F.col("age_days") == k, F.col("views")))
              for k in (1, 3, 5, EARLY_DAYS, TARGET_DAY)}
    clips = by_age.where(F.col("age_days") <= TARGET_DAY).groupBy(*SERIES, "platform_publish_date").agg(
        *[value.alias(name) for name, value in on_day.items()]).where("views_7 is not null")

    def log(name: str) -> F.Column:
        return F.log1p(F.greatest(F.coalesce(name, F.lit(0)), F.lit(0)).cast("double"))

    inputs = {"level": log("views_7"), "late": log("views_7") - log("views_5"), "middle": log("views_5") - log("views_3"),
              "early": log("views_3") - log("views_1"),
              **{p: (F.col("platform") == p).cast("double") for p in PLATFORMS[1:]}}
    clips = write_table(clips.select("*", *[x.alias(f"_{name}") for name, x in inputs.items()],
                                     (log("views_30") - log("views_7")).alias("_growth")), "views_forecast-clips")
    known = clips.where(F.date_add("platform_publish_date", TARGET_DAY) < F.lit(start)).where("views_30 is not null")
    new = VectorAssembler(inputCols=[f"_{name}" for name in inputs], outputCol="_inputs").transform(
        clips.where(F.col("platform_publish_date") >= F.lit(start)))
    n, median = known.agg(F.count("*"), F.percentile_approx("_growth", 0.5)).first()
    if n >= LEAST_TO_FIT:
        assembler = VectorAssembler(inputCols=[f"_{name}" for name in inputs], outputCol="_inputs")
        # The Huber loss keeps single viral clips from bending the model.
        model = LinearRegression(labelCol="_growth", featuresCol="_inputs", predictionCol="_grown", loss="huber",
                                 regParam=0.001, maxIter=200, tol=1e-10).fit(assembler.transform(known))
        new = model.transform(new)
    else:
        new = new.withColumn("_grown", F.lit(median).cast("double"))
    return new.select("brand_id", "generated_video_id", "platform", "platform_publish_date", "views_7", "views_30",
                      F.when(F.col("_grown").isNotNull(), F.greatest(
                          F.expm1(F.col("_level") + F.col("_grown")), F.lit(0.0))).alias("predicted_views_30"))


# ---------------------------------------------------------------- peers of equal age

PEERS = ["brand_id", "platform", "age_days"]


def age_benchmark(by_age: DataFrame) -> DataFrame:
    """Each publication's latest views against those its brand's publications had at the same age.

    Rank and exact median come from counts of equal values. Values are dealt into ranges by their
    magnitude; the few range totals of a group say how many peers lie below each, so values are only
    ordered within a range and no task holds all peers of a large brand.
    """
    latest = by_age.groupBy("brand_id", "generated_video_id", "platform").agg(
        F.max(F.struct("metric_date", "age_days", "views")).alias("_l")).select(
        "brand_id", "generated_video_id", "platform", "_l.*")
    asked = latest.select(*PEERS).distinct()
    size = F.when(F.col("views") < 0, -1).otherwise(F.length(F.bin("views")) * 10 + F.substring(
        F.col("views").cast("string"), 1, 1).cast("int"))
    values = by_age.join(asked, PEERS, "left_semi").groupBy(*PEERS, size.alias("size"), "views").agg(
        F.count("*").alias("n"))
    # ``size`` must not fall as views grow, so ranges are put in order by their least value.
    ranges = values.groupBy(*PEERS, "size").agg(F.sum("n").alias("in_range"), F.min("views").alias("least"))
    upward = Window.partitionBy(*PEERS).orderBy("least")
    ranges = ranges.select(*PEERS, "size", (F.sum("in_range").over(upward) - F.col("in_range")).alias("below"),
                           F.sum("in_range").over(Window.partitionBy(*PEERS)).alias("peers"))
    within = Window.partitionBy(*PEERS, "size").orderBy("views")
    placed = values.withColumn("upto", F.sum("n").over(within)).join(ranges, [*PEERS, "size"]).withColumn(
        "upto", F.col("upto") + F.col("below"))

    def holds(place: F.Column) -> F.Column:
        return F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place), F.col("views")))

    middle = placed.groupBy(*PEERS).agg(
        F.max("peers").alias("peers"),
        ((holds(F.floor((F.col("peers") + 1) / 2)) + holds(F.floor(F.col("peers") / 2) + 1)) / 2.0).cast(
            "double").alias("typical_views"))
    position = placed.select(*PEERS, "views", (F.col("peers") - F.col("upto") + 1).alias("position"))
    return latest.join(position, [*PEERS, "views"]).join(middle, PEERS).select(
        "brand_id", "generated_video_id", "platform", "metric_date", "age_days", "views", "peers", "typical_views",
        "position")


# ---------------------------------------------------------------- cohorts

def cohort_retention(catalog: DataFrame, observed: DataFrame) -> DataFrame:
    """Share of the measured clips of a brand and publication week that still gained a view N days on.

    A clip counts once however many platforms carry it, and in its cohort even if never measured.
    """
    clips = catalog.select("brand_id", "generated_video_id", "canonical_publish_date").distinct()
    cohorts = clips.groupBy("brand_id", week_start("canonical_publish_date").alias("publish_week")).agg(
        F.count("*").alias("cohort_clips"))
    days = observed.where(F.col("views_gain").isNotNull()).groupBy("generated_video_id", "metric_date").agg(
        F.max("views_gain").alias("gain"))
    measured = days.join(clips, "generated_video_id").groupBy(
        "brand_id", week_start("canonical_publish_date").alias("publish_week"),
        F.datediff("metric_date", "canonical_publish_date").alias("days_since_publish")).agg(
        F.count("*").alias("measured_clips"), F.count(F.when(F.col("gain") >= 1, 1)).alias("gaining_clips"))
    return measured.join(cohorts, ["brand_id", "publish_week"]).select(
        "brand_id", "publish_week", "days_since_publish", "cohort_clips", "measured_clips", "gaining_clips",
        safe_ratio("gaining_clips", "measured_clips").alias("gaining_share"))


# ---------------------------------------------------------------- jobs

def run_views_forecast(spark: SparkSession, source_dir: str, start: dt.date = FORECAST_FROM) -> DataFrame:
    """Forecast views of new clip publications 30 days after going live, from their first week."""
    return forecast_views(views_by_age(build_short_daily_gains(spark, source_dir)), start)


def run_clip_age_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each publication's views against the brand's other publications at the same age."""
    by_age = write_table(views_by_age(build_short_daily_gains(spark, source_dir)), "clip_age_benchmark-views")
    return age_benchmark(by_age)


def run_clip_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of a brand's clips still gaining views N days after publication, by publication week."""
    videos, snaps = load(spark, source_dir, "generated_videos", "video_snapshots")
    catalog = published_platform_catalog(video_dimension(videos))
    return cohort_retention(catalog, observed_daily_gains(catalog, pacific_daily_snapshots(snaps)))
