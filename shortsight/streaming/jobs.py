"""Structured Streaming versions of the incremental tables.

Sources are file streams with the declared schema; progress and keyed state live
in a checkpoint folder on shared storage, so a stopped job restarts where it
left off. Keyed "latest row" state is a streaming aggregation of ``max(struct)``
whose first fields encode the ordering (NULL-first fields are preceded by an
is-NULL flag); in update mode each micro-batch emits only the keys it changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.sources.schemas import struct_of

from shortsight.functions.columns import instagram_views, pacific_date, parse_iso_timestamp
from shortsight.functions.labels import CONTENT_TYPES, PLATFORMS
from shortsight.operators.aggregate import pivot_sums
from shortsight.plans.channels import CONTENT_TYPE_COLUMNS
from shortsight.plans.gains import PDS_COLUMNS
from shortsight.plans.metrics import METRICS_SCHEMA, daily_metrics
from shortsight.session import new_run_folder
from shortsight.sources import schema_of, source_path
from shortsight.streaming.sinks import KeyedLogSink


def stream_source(spark: SparkSession, name: str, location: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw table ``name`` read as a stream of appended Parquet files.

    The path is given as a glob that matches exactly the table's own path, so the
    table may be a single file or a folder that new part files are added to.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source_path(location, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def latest_state(rows: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 payload: Sequence[str]) -> DataFrame:
    """Streaming keyed state: per key, the payload of the greatest ``order`` tuple."""
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c).alias(c) for c in payload]))
    return rows.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in payload if c not in keys])


def null_first(c: str) -> list[Column]:
    """Ordering fields that put NULL above every value."""
    return [F.col(c).isNull(), F.col(c)]


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    q.awaitTermination()
    return q


def snapshot_stream_daily_metrics(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Appends the daily-metrics row of every arriving snapshot row (exactly once:
    the file sink commits each batch in its own log)."""
    q = daily_metrics(stream).writeStream.format("parquet").outputMode("append").option("path", sink)
    _run(q, checkpoint)


# Micro-batches between snapshots of a keyed sink.
COMPACT_EVERY = 50


def snapshot_stream_pacific_latest(stream: DataFrame, sink: KeyedLogSink, checkpoint: str,
                                   compact_every: int | None = COMPACT_EVERY) -> None:
    """Keeps the latest snapshot per brand, platform, video and Pacific day; rows
    arriving days late still replace older state (no watermark drops them)."""
    rows = (stream.where(F.col("brand_id").isNotNull() & F.col("video_id").isNotNull()
                         & F.col("channel_type").isin(list(PLATFORMS)))
                  .select("brand_id", F.col("channel_type").alias("platform"),
                          F.col("video_id").alias("platform_video_id"),
                          pacific_date("effective_at", "snapshot_date").alias("metric_date"),
                          "effective_at", "snapshot_date",
                          instagram_views().alias("lifetime_views"),
                          F.col("likes").alias("lifetime_likes"),
                          F.col("comments").alias("lifetime_comments"), "stats_source"))
    keys = ["brand_id", "platform", "platform_video_id", "metric_date"]
    order = [F.col("effective_at"), *null_first("snapshot_date"), F.col("lifetime_views"),
             F.col("lifetime_likes"), F.col("lifetime_comments"), F.col("stats_source")]
    state = latest_state(rows, keys, order, PDS_COLUMNS)
    q = (state.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: sink.write_and_maybe_compact(df, batch_id, compact_every)))
    _run(q, checkpoint)


def comment_stream_latest(stream: DataFrame, sink: KeyedLogSink, checkpoint: str,
                          compact_every: int | None = COMPACT_EVERY) -> None:
    """Keeps the newest fetch of every comment: latest updated_at, then latest
    readable published_at, NULLs last; remaining ties take the greatest values."""
    cols = [f.name for f in stream.schema.fields]
    keys = ["platform", "comment_id"]
    rows = stream.withColumn("_published", parse_iso_timestamp("published_at"))
    order = [F.col("updated_at"), F.col("_published"), *[F.col(c) for c in cols if c not in keys]]
    state = latest_state(rows, keys, order, cols)
    q = (state.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: sink.write_and_maybe_compact(df, batch_id, compact_every)))
    _run(q, checkpoint)


def traffic_stream_upsert(stream: DataFrame, sink: KeyedLogSink, checkpoint: str,
                          compact_every: int | None = COMPACT_EVERY) -> None:
    """Keeps the newest fetch per day, video and traffic source (NULL fetch time last)."""
    cols = [f.name for f in stream.schema.fields]
    keys = ["snapshot_date", "video_id", "traffic_source_type"]
    order = [F.col("fetched_at"), *[F.col(c) for c in cols if c not in keys]]
    state = latest_state(stream, keys, order, cols)
    q = (state.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: sink.write_and_maybe_compact(df, batch_id, compact_every)))
    _run(q, checkpoint)


def content_type_stream_upsert(stream: DataFrame, kept: KeyedLogSink, mart: KeyedLogSink,
                               checkpoint: str, compact_every: int | None = COMPACT_EVERY) -> None:
    """Maintains the brand content-type table as fetches arrive.

    Keyed state holds the winning fetch per brand, day and upper-cased type. After
    each micro-batch the brand-days it touched are recomputed from the winning
    fetches and replace their rows in the mart sink.
    """
    rows = stream.withColumn("_type", F.upper("creator_content_type"))
    keys = ["brand_id", "metric_date", "_type"]
    order = [*null_first("fetched_at"), *null_first("channel_id"), F.col("views"),
             F.col("owner_user_id")]
    payload = ["brand_id", "metric_date", "_type", "owner_user_id", "channel_id", "views",
               "fetched_at"]
    state = latest_state(rows, keys, order, payload)

    def apply(changed: DataFrame, batch_id: int) -> None:
        kept.write_and_maybe_compact(changed, batch_id, compact_every)
        spark = changed.sparkSession
        touched = changed.select(F.col("brand_id").alias("_b"), F.col("metric_date").alias("_d")).distinct()
        # A micro-batch touches a few days; only those days of the kept state are reread.
        days = [r[0] for r in touched.select("_d").distinct().collect()]
        current = kept.read(spark, where=F.col("metric_date").isin(days))
        affected = current.join(touched, F.col("brand_id").eqNullSafe(F.col("_b"))
                                & (F.col("metric_date") == F.col("_d")), "left_semi")
        extra = [F.max("owner_user_id").alias("owner_user_id"), F.max("channel_id").alias("channel_id"),
                 F.max("fetched_at").alias("effective_at")]
        pivot = pivot_sums(affected, ["brand_id", "metric_date"], "_type", "views", CONTENT_TYPES,
                           default=F.lit(0), extra=extra)
        mart.write_and_maybe_compact(pivot.select(*[F.col(c).cast("long") if c in CONTENT_TYPES else F.col(c)
                                                    for c in CONTENT_TYPE_COLUMNS]), batch_id, compact_every)

    q = state.writeStream.outputMode("update").foreachBatch(apply)
    _run(q, checkpoint)


# ---------------------------------------------------------------- sink schemas

PDS_SCHEMA = struct_of([
    ("brand_id", "string"), ("platform", "string"), ("platform_video_id", "string"),
    ("metric_date", "date"), ("effective_at", "timestamp_ntz"), ("lifetime_views", "bigint"),
    ("lifetime_likes", "bigint"), ("lifetime_comments", "bigint"), ("stats_source", "string")
])
KEPT_CONTENT_SCHEMA = struct_of([
    ("brand_id", "string"), ("metric_date", "date"), ("_type", "string"),
    ("owner_user_id", "string"), ("channel_id", "string"), ("views", "bigint"),
    ("fetched_at", "timestamp")
])
CONTENT_MART_SCHEMA = struct_of([
    ("brand_id", "string"), ("owner_user_id", "string"), ("channel_id", "string"),
    ("metric_date", "date"), ("shorts_views", "bigint"), ("vod_views", "bigint"),
    ("live_views", "bigint"), ("effective_at", "timestamp")
])


# ---------------------------------------------------------------- jobs

def run_snapshot_stream_daily_metrics(spark: SparkSession, source_dir: str,
                                      folder: str | None = None) -> DataFrame:
    """Appends the daily-metrics row of every arriving snapshot row exactly once."""
    folder = folder or new_run_folder(spark, "snapshot_stream_daily_metrics")
    snapshot_stream_daily_metrics(stream_source(spark, "video_snapshots", source_dir),
                                  f"{folder}/sink", f"{folder}/checkpoint")
    return spark.read.schema(METRICS_SCHEMA).parquet(f"{folder}/sink")


def run_snapshot_stream_pacific_latest(spark: SparkSession, source_dir: str,
                                       folder: str | None = None) -> DataFrame:
    """Keeps the latest snapshot per brand, platform, video and Pacific day."""
    folder = folder or new_run_folder(spark, "snapshot_stream_pacific_latest")
    sink = KeyedLogSink(f"{folder}/sink", ["brand_id", "platform", "platform_video_id", "metric_date"],
                        PDS_SCHEMA)
    snapshot_stream_pacific_latest(stream_source(spark, "video_snapshots", source_dir), sink,
                                   f"{folder}/checkpoint")
    return sink.read(spark)


def run_comment_stream_latest(spark: SparkSession, source_dir: str,
                              folder: str | None = None) -> DataFrame:
    """Keeps the newest fetch of every comment."""
    folder = folder or new_run_folder(spark, "comment_stream_latest")
    sink = KeyedLogSink(f"{folder}/sink", ["platform", "comment_id"], schema_of("social_comments"))
    comment_stream_latest(stream_source(spark, "social_comments", source_dir), sink,
                          f"{folder}/checkpoint")
    return sink.read(spark)


def run_traffic_stream_upsert(spark: SparkSession, source_dir: str,
                              folder: str | None = None) -> DataFrame:
    """Keeps the newest fetch per day, video and traffic source (NULL fetch time last)."""
    folder = folder or new_run_folder(spark, "traffic_stream_upsert")
    sink = KeyedLogSink(f"{folder}/sink", ["snapshot_date", "video_id", "traffic_source_type"],
                        schema_of("yt_traffic_sources"))
    traffic_stream_upsert(stream_source(spark, "yt_traffic_sources", source_dir), sink,
                          f"{folder}/checkpoint")
    return sink.read(spark)


def run_content_type_stream_upsert(spark: SparkSession, source_dir: str,
                                   folder: str | None = None) -> DataFrame:
    """Maintains the brand content-type table as fetches arrive."""
    folder = folder or new_run_folder(spark, "content_type_stream_upsert")
    kept = KeyedLogSink(f"{folder}/kept", ["brand_id", "metric_date", "_type"], KEPT_CONTENT_SCHEMA)
    mart = KeyedLogSink(f"{folder}/sink", ["brand_id", "metric_date"], CONTENT_MART_SCHEMA)
    content_type_stream_upsert(stream_source(spark, "yt_content_types", source_dir), kept, mart,
                               f"{folder}/checkpoint")
    return mart.read(spark)
