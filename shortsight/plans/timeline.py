"""Which stretches of the long source videos have been cut into clips, and what those clips earned."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortsight.functions.columns import json_number
from shortsight.plans.common import load, write_table
from shortsight.plans.gains import run_cross_platform_views
from shortsight.plans.videos import DIMENSION_COLUMNS, current_versions

#: Seconds of a source video whose clips are put in order together.
SLOT_SECONDS = 60

_PLACE = ["source_video_id", "slot"]


def clip_spans(videos: DataFrame) -> DataFrame:
    """Where each current clip lies in its source video, for clips whose plan entry tells."""
    current = current_versions(videos, DIMENSION_COLUMNS, extra=["raw_plan_entry_json"])
    return current.select("generated_video_id", "source_video_id", "publish_status",
                          json_number("raw_plan_entry_json", "start").alias("start"),
                          json_number("raw_plan_entry_json", "end").alias("end")).where(
        F.col("source_video_id").isNotNull() & (F.col("end") > F.col("start")))


def _with_earlier(spans: DataFrame, value: Column, out: str, total: Callable[[Column], Column],
                  both: Callable[[Column, Column], Column]) -> DataFrame:
    """Adds ``total(value)`` over all spans of the source that come before a span.

    One total per slot is carried over to the later slots, so only the spans of one slot are sorted
    together and a source with very many clips is spread over many tasks.
    """
    spans = spans.withColumn("_value", value)
    before = Window.partitionBy("source_video_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.groupBy(*_PLACE).agg(total(F.col("_value")).alias("_slot")).select(
        *_PLACE, total(F.col("_slot")).over(before).alias("_carried"))
    within = Window.partitionBy(*_PLACE).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("_within", total(F.col("_value")).over(within)).join(carried, _PLACE).withColumn(
        out, both(F.col("_carried"), F.col("_within"))).drop("_value", "_carried", "_within")


def source_timeline_coverage(spans: DataFrame, views: DataFrame) -> DataFrame:
    """The stretches of each source video that clips cover; clips that overlap or touch share one.

    ``views`` has total_views per generated_video_id. A second is recut if two or more clips hold it.
    """
    clips = spans.join(views.select("generated_video_id", "total_views"), "generated_video_id", "left").groupBy(
        "source_video_id", "start", "end").agg(
        F.count("*").alias("clips"), F.count(F.when(F.col("publish_status") == "published", 1)).alias("published"),
        F.sum("total_views").alias("views")).withColumn("slot", F.floor(F.col("start") / SLOT_SECONDS))
    clips = _with_earlier(clips, F.col("end"), "covered_to", F.max, F.greatest)
    # What a span shares with earlier ones is one piece from its start on; all of it, if cut twice alike.
    twice_to = F.when(F.col("clips") > 1, F.col("end")).otherwise(
        F.when(F.col("covered_to").isNotNull(), F.least("end", "covered_to")))
    clips = _with_earlier(clips.withColumn("twice_to", twice_to), F.col("twice_to"), "recut_to", F.max, F.greatest)
    opens = F.coalesce(F.col("start") > F.col("covered_to"), F.lit(True)).cast("int")
    clips = _with_earlier(clips.withColumn("opens", opens), F.col("opens"), "earlier", F.sum,
                          lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    recut = F.greatest(F.col("twice_to") - F.greatest("start", "recut_to"), F.lit(0))
    return clips.groupBy("source_video_id", (F.col("earlier") + F.col("opens")).cast("int").alias("stretch_number")).agg(
        F.min("start").cast("double").alias("stretch_start"), F.max("end").cast("double").alias("stretch_end"),
        F.sum("clips").alias("clips"), F.sum("published").alias("published_clips"),
        F.round(F.sum(F.when(F.col("twice_to").isNotNull(), recut).otherwise(0)), 3).cast("double").alias("recut_sec"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"))


def run_source_timeline_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of each source video already cut into clips, how much was cut twice, and their views."""
    spans = write_table(clip_spans(load(spark, source_dir, "generated_videos")), "source_timeline-spans")
    return source_timeline_coverage(spans, run_cross_platform_views(spark, source_dir))
