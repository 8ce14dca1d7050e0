"""What a build changed in the stored tables, compared key by key with the build before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.operators.state import HistoryTable, stored_table
from shortsight.plans import build, metrics, videos
from shortsight.plans.common import write_table
from shortsight.session import new_run_folder
from shortsight.sources import TABLES, publish, read_source

MART_KEYS = {
    "video_dimension": ["generated_video_id"],
    "video_history": ["id", "valid_from"],
    "short_daily_gains": ["metric_date", "brand_id", "generated_video_id", "platform"],
    "youtube_insights_daily": ["metric_date", "youtube_video_id"],
    "brand_content_type_daily": ["brand_id", "metric_date"],
    "social_comment_feed": ["platform", "comment_id"],
    "video_daily_metrics": metrics.METRICS_KEY,
}
# When a row reached the raw table.
ARRIVED_AT = {
    "generated_videos": "updated_at", "instagram_queue": "updated_at", "social_comments": "updated_at",
    "video_snapshots": "effective_at", "channel_subscribers": "effective_at",
    "yt_traffic_sources": "fetched_at", "yt_video_retention": "fetched_at", "yt_content_types": "fetched_at",
}
DEFAULT_CUTOFF = dt.datetime(2026, 2, 15, 12)


def key_states(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The key and a hash of every row: enough to tell later whether the key's rows changed, without
    keeping the rows. Nothing is shuffled."""
    return table.select(*keys, F.xxhash64(*sorted(table.columns)).alias("_hash"))


def key_changes(previous: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row that counts the keys (NULL being a value) of two ``key_states``: previous_keys, current_keys,
    added_keys, removed_keys, changed_keys. A key has changed if the number of its rows or the sum of their
    hashes has."""
    tagged = previous.withColumn("_now", F.lit(0)).unionByName(current.withColumn("_now", F.lit(1)))
    hashes = F.col("_hash").cast("decimal(20,0)")
    each = tagged.groupBy(*keys).agg(
        F.count(F.when(F.col("_now") == 0, 1)).alias("_before"), F.count(F.when(F.col("_now") == 1, 1)).alias("_after"),
        F.sum(F.when(F.col("_now") == 1, hashes).otherwise(-hashes)).alias("_moved"))
    before, after = F.col("_before") > 0, F.col("_after") > 0
    differs = (F.col("_before") != F.col("_after")) | (F.col("_moved") != 0)
    return each.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in {
        "previous_keys": before, "current_keys": after, "added_keys": ~before, "removed_keys": ~after,
        "changed_keys": before & after & differs}.items()])


def build_and_record(raw: Mapping[str, DataFrame], state: str, number: int) -> None:
    """Runs build ``number`` on the state that the last one left, checks its marts and stores their key
    states. A build whose last key state is stored has ended and is not run again."""
    spark = raw["generated_videos"].sparkSession
    done = f"{state}/keys/build={number}"
    if stored_table(spark, f"{done}/{list(MART_KEYS)[-1]}") is not None:
        return
    marts = build.build_marts(raw, state)
    publish(build.check_marts(marts, raw), f"{state}/checks/build={number}")
    history = HistoryTable(spark, f"{state}/history", videos.history_schema()).read()
    for name, keys in MART_KEYS.items():
        table = history if name == "video_history" else marts[name]
        publish(key_states(table, keys), f"{done}/{name}")


def build_changes(spark: SparkSession, state: str, number: int) -> DataFrame:
    """The keys that build ``number`` added, removed and changed in each mart."""
    out = None
    for name, keys in MART_KEYS.items():
        previous, current = (spark.read.parquet(f"{state}/keys/build={k}/{name}") for k in (number - 1, number))
        row = key_changes(previous, current, keys).select(F.lit(name).alias("mart_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def run_build_changes(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                      state_dir: str | None = None) -> DataFrame:
    """Builds once from the raw rows that had arrived by ``cutoff`` (UTC) and once more, on the stored
    tables, from all rows; reports what the second build changed. Given the ``state_dir`` of a run that
    stopped, it goes on from there."""
    state = state_dir or new_run_folder(spark, "build_changes")
    raw = {n: read_source(spark, n, source_dir, validate=True) for n in TABLES}
    until = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    build_and_record({n: df.where(F.col(ARRIVED_AT[n]).cast("timestamp_ntz") <= until) for n, df in raw.items()},
                     state, 1)
    build_and_record(raw, state, 2)
    return write_table(build_changes(spark, state, 2), "build_changes-report")
