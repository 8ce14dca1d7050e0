"""Comments: the current row per platform comment, its clip by prioritised id
matching, timestamp quarantine, moderation, activity and thread reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.functions.columns import parse_iso_timestamp, surrogate_key
from shortsight.operators.dedup import latest_per_key, tiebreak_order
from shortsight.operators.matching import MatchRule, best_match
from shortsight.plans.common import load, write_table
from shortsight.plans.videos import video_dimension
from shortsight.session import storage_root

CANDIDATE_PAYLOAD = ["generated_video_id", "brand_id", "source_video_id", "youtube_video_id",
                     "instagram_media_id", "facebook_video_id", "publish_status",
                     "planned_publish_at", "published_at", "generated_title", "updated_at"]
FEED_COLUMNS = [
    "comment_sk", "platform", "comment_id", "parent_id", "thread_id", "is_reply", "owner_user_id",
    "commenter_name", "comment_text", "comment_status", "moderation_flagged", "moderation_reason",
    "like_count", "comment_url", "comment_published_at", "comment_updated_at",
    "moderation_checked_at", "comment_video_id", "comment_instagram_media_id", "queue_id",
    "source_video_title", "generated_video_id", "brand_id", "source_video_id", "youtube_video_id",
    "instagram_media_id", "facebook_video_id", "publish_status", "planned_publish_at",
    "video_published_at", "generated_title",
]
COMMENT_KEY = ["platform", "comment_id"]


def match_rules() -> list[MatchRule]:
    """Which comment id matches which clip id, by platform and priority."""
    p = F.col("platform")
    return [
        MatchRule(1, p == "youtube", "video_id", "youtube_video_id"),
        MatchRule(1, p == "instagram", "instagram_media_id", "instagram_media_id"),
        MatchRule(1, p == "facebook", "video_id", "facebook_video_id"),
        MatchRule(2, p.isin("instagram", "facebook"), "video_id", "source_video_id"),
    ]


def candidate_recency() -> list:
    """Within a priority: the most recently updated clip version (NULL last), then the lowest id."""
    return [F.col("updated_at").desc_nulls_last(), F.col("generated_video_id").asc()]


def current_comments(comments: DataFrame) -> DataFrame:
    """Newest fetch per (platform, comment_id): latest updated_at, then latest parsed
    published_at, NULLs last; remaining ties take the greatest stored values."""
    rows = comments.withColumn("_published", parse_iso_timestamp("published_at"))
    order = [F.col("updated_at").desc_nulls_last(), F.col("_published").desc_nulls_last(),
             *tiebreak_order(comments, exclude=COMMENT_KEY, descending=True)]
    return latest_per_key(rows, COMMENT_KEY, order, tiebreak=False)


def matched_comments(comments: DataFrame, dimension: DataFrame) -> DataFrame:
    """Current comments with the winning clip version as struct ``clip``."""
    return best_match(current_comments(comments), dimension, match_rules(), candidate_recency(),
                      CANDIDATE_PAYLOAD, out="clip", priority_out="match_priority",
                      spread_cols=COMMENT_KEY, keys_from=comments)


def social_comment_feed(comments: DataFrame, dimension: DataFrame) -> DataFrame:
    """One current row per platform comment, linked to its clip."""
    m = matched_comments(comments, dimension)

    def c(name: str):
        return F.col(f"clip.{name}")

    return m.select(
        surrogate_key(["platform", "comment_id"]).alias("comment_sk"), "platform", "comment_id",
        "parent_id", "thread_id", F.col("parent_id").isNotNull().alias("is_reply"), "owner_user_id",
        F.col("author").alias("commenter_name"), F.col("text").alias("comment_text"),
        F.col("status").alias("comment_status"), "moderation_flagged", "moderation_reason",
        "like_count", "comment_url", F.col("_published").alias("comment_published_at"),
        F.col("updated_at").alias("comment_updated_at"), "moderation_checked_at",
        F.col("video_id").alias("comment_video_id"),
        F.col("instagram_media_id").alias("comment_instagram_media_id"), "queue_id",
        F.col("video_title").alias("source_video_title"),
        *[c(n).alias(n) for n in ("generated_video_id", "brand_id", "source_video_id",
                                  "youtube_video_id", "instagram_media_id", "facebook_video_id",
                                  "publish_status", "planned_publish_at")],
        c("published_at").alias("video_published_at"), c("generated_title").alias("generated_title"))


def comment_video_match(comments: DataFrame, dimension: DataFrame) -> DataFrame:
    """The clip each current comment belongs to and the rule priority that linked it."""
    m = matched_comments(comments, dimension)
    return m.select("platform", "comment_id", F.col("clip.generated_video_id").alias("generated_video_id"),
                    "match_priority")


def comment_timestamp_quarantine(comments: DataFrame) -> DataFrame:
    """Raw comment rows whose published_at text is present but unreadable."""
    bad = F.col("published_at").isNotNull() & parse_iso_timestamp("published_at").isNull()
    return comments.where(bad).select("platform", "comment_id", "published_at", "updated_at")


def moderation_summary(feed: DataFrame) -> DataFrame:
    """Checked, flagged and removed current comments per brand, platform and reason."""
    return feed.groupBy("brand_id", "platform", "moderation_reason").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count("moderation_checked_at").alias("checked"),
        F.count(F.when(F.col("moderation_flagged"), 1)).alias("flagged"),
        F.count(F.when(F.col("comment_status").isin("deleted", "hidden"), 1)).alias("removed"))


def moderation_backlog(feed: DataFrame) -> DataFrame:
    """Comments nobody has checked yet, with how often the same text and the same commenter were
    checked and flagged before.

    Texts are the same whatever their case and white space. They are compared by digest, so no text is
    shuffled; comments without a text or name get a key of their own, which nothing else has.
    """
    text = F.lower(F.trim(F.regexp_replace("comment_text", r"(?U)\s+", " ")))
    own = F.concat_ws(" ", "platform", "comment_id")
    rows = write_table(feed.select(
        "platform", "comment_id", "brand_id", "generated_video_id", "comment_status", "moderation_flagged",
        F.col("moderation_checked_at").isNotNull().alias("checked"),
        F.coalesce(F.when(text != "", F.sha2(text, 256)), own).alias("text_key"),
        F.coalesce(F.sha2(F.concat("platform", F.lit("\n"), "commenter_name"), 256), own).alias("commenter_key")),
        "moderation_backlog-comments")
    found = rows.where(~F.col("checked") & F.coalesce(~F.col("comment_status").isin("deleted", "hidden"), F.lit(True)))
    counts = []
    for what in ("text", "commenter"):
        names = [f"same_{what}_checked", f"same_{what}_flagged"]
        past = rows.where("checked").groupBy(f"{what}_key").agg(
            F.count("*").alias(names[0]), F.count(F.when(F.col("moderation_flagged"), 1)).alias(names[1]))
        found = found.join(past, f"{what}_key", "left")
        counts += [F.coalesce(n, F.lit(0)).alias(n) for n in names]
    return found.select("platform", "comment_id", "brand_id", "generated_video_id", *counts)


def comment_daily_activity(feed: DataFrame) -> DataFrame:
    """Comments, replies, distinct commenters, flags and likes per clip, platform and day.

    The distinct count is planned as a two-level aggregate, so a clip with a huge
    comment volume is pre-aggregated on every map task.
    """
    rows = feed.where(F.col("comment_published_at").isNotNull()).withColumn(
        "comment_date", F.to_date("comment_published_at"))
    return rows.groupBy("generated_video_id", "platform", "comment_date").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(F.col("is_reply"), 1)).alias("replies"),
        F.count_distinct("commenter_name").alias("commenters"),
        F.count(F.when(F.col("moderation_flagged"), 1)).alias("flagged"),
        F.coalesce(F.sum("like_count"), F.lit(0)).cast("long").alias("likes"))


def comment_thread_summary(feed: DataFrame) -> DataFrame:
    """Per thread: replies, repliers, latest reply and the top comment's likes."""
    rows = feed.where(F.col("thread_id").isNotNull())
    is_top = F.col("comment_id") == F.col("thread_id")
    reply = F.col("is_reply")
    return rows.groupBy("platform", "thread_id").agg(
        F.count(F.when(reply, 1)).alias("replies"),
        F.count_distinct(F.when(reply, F.col("commenter_name"))).alias("repliers"),
        F.max(F.when(reply, F.col("comment_published_at"))).alias("last_reply_at"),
        F.bool_or(is_top).alias("top_present"),
        F.max(F.when(is_top, F.col("like_count"))).alias("top_like_count"),
        F.max("generated_video_id").alias("generated_video_id"))


def approx_unique_commenters(feed: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Approximate distinct commenters per clip and platform, in one pass at any size.

    A theta sketch holds up to ``2 ** log2_entries`` hashes: groups below that are
    counted exactly, larger ones with a relative error below 1% as a rule.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("commenter_name", log2_entries))
    return feed.groupBy("generated_video_id", "platform").agg(
        F.coalesce(estimate, F.lit(0)).cast("long").alias("commenters_approx"),
        F.count(F.lit(1)).alias("comments"))


def comment_thread_depth(feed: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Depth and top-most reachable ancestor of every comment, by pointer jumping.

    Each round joins unresolved comments to the state of the comment they point
    at and doubles the distance covered, so ``ceil(log2(n)) + 1`` rounds resolve
    any tree; comments still unresolved then sit on a cycle and get NULLs.
    Lineage is cut every round with a reliable checkpoint.
    """
    spark = feed.sparkSession
    storage_root(spark)   # makes sure reliable checkpoints have a shared folder
    nodes = feed.select("platform", "comment_id", "parent_id")
    parents = nodes.select(F.col("platform").alias("_pp"), F.col("comment_id").alias("_pc"))
    init = (nodes.join(parents, (F.col("platform") == F.col("_pp")) & (F.col("parent_id") == F.col("_pc")),
                       "left")
                 .select("platform", "comment_id",
                         F.when(F.col("parent_id").isNull() | F.col("_pc").isNull(), F.lit(True))
                          .otherwise(F.lit(False)).alias("done"),
                         F.when(F.col("_pc").isNotNull(), F.col("parent_id")).alias("ptr"),
                         F.when(F.col("_pc").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
                         F.col("comment_id").alias("root"),
                         (F.col("parent_id").isNotNull() & F.col("_pc").isNull()).alias("orphan")))
    state = init.checkpoint()
    total = state.count()
    rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 1
    for i in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        look = state.select(*[F.col(c).alias(f"p_{c}") for c in state.columns])
        todo = state.where(~F.col("done"))
        step = todo.join(look, (F.col("platform") == F.col("p_platform")) & (F.col("ptr") == F.col("p_comment_id")),
                         "left")
        resolved = F.col("p_done")
        moved = step.select(
            "platform", "comment_id", resolved.alias("done"),
            F.when(resolved, F.lit(None).cast("string")).otherwise(F.col("p_ptr")).alias("ptr"),
            (F.col("dist") + F.col("p_dist")).alias("dist"),
            F.when(resolved, F.col("p_root")).otherwise(F.col("root")).alias("root"),
            F.when(resolved, F.col("p_orphan")).otherwise(F.col("orphan")).alias("orphan"))
        state = state.where(F.col("done")).unionByName(moved)
        if (i + 1) % checkpoint_every == 0:
            state = state.checkpoint()
    return state.select(
        "platform", "comment_id",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("root")).alias("root_comment_id"),
        (F.col("done") & F.col("orphan")).alias("orphan"))


def comment_response_time(feed: DataFrame) -> DataFrame:
    """How fast top comments get their first reply, per clip and platform.

    A thread's response time is from its top comment to the earliest reply in the
    thread, in minutes; threads without a dated top comment are left out, and
    threads without a dated reply count as unanswered.
    """
    tops = (feed.where(F.col("parent_id").isNull() & F.col("comment_published_at").isNotNull())
                .select("platform", F.col("comment_id").alias("thread_id"), "generated_video_id",
                        F.col("comment_published_at").alias("top_at")))
    first_reply = (feed.where(F.col("is_reply") & F.col("thread_id").isNotNull()
                              & F.col("comment_published_at").isNotNull())
                       .groupBy("platform", "thread_id")
                       .agg(F.min("comment_published_at").alias("first_reply_at")))
    threads = tops.join(first_reply, ["platform", "thread_id"], "left")
    minutes = F.timestamp_diff("MICROSECOND", F.col("top_at"), F.col("first_reply_at")).cast("double") / 6e7
    return (threads.withColumn("_minutes", minutes)
                   .groupBy("generated_video_id", "platform")
                   .agg(F.count(F.lit(1)).alias("threads"),
                        F.count("_minutes").alias("answered_threads"),
                        F.avg("_minutes").alias("mean_response_minutes"),
                        F.max("_minutes").alias("max_response_minutes")))


# ---------------------------------------------------------------- jobs

def build_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    comments, videos = load(spark, source_dir, "social_comments", "generated_videos")
    return social_comment_feed(comments, video_dimension(videos))


def run_social_comment_feed(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """One current row per platform comment, linked to its clip."""
    return write_table(build_feed(spark, source_dir), "social_comment_feed", target)


def run_comment_video_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clip each current comment belongs to and the rule priority that linked it."""
    comments, videos = load(spark, source_dir, "social_comments", "generated_videos")
    return comment_video_match(comments, video_dimension(videos))


def run_comment_timestamp_quarantine(spark: SparkSession, source_dir: str,
                                     target: str | None = None) -> DataFrame:
    """Writes unreadable-timestamp rows to their own table, apart from the feed."""
    quarantined = comment_timestamp_quarantine(load(spark, source_dir, "social_comments"))
    return write_table(quarantined, "comment_timestamp_quarantine", target)


def run_moderation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checked, flagged and removed current comments per brand, platform and reason."""
    return moderation_summary(build_feed(spark, source_dir))


def run_moderation_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments that wait for moderation, with earlier decisions on the same text and commenter."""
    return moderation_backlog(build_feed(spark, source_dir))


def run_comment_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments, replies, distinct commenters, flags and likes per clip, platform and day."""
    return comment_daily_activity(build_feed(spark, source_dir))


def run_comment_thread_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per thread: replies, repliers, latest reply and the top comment's likes."""
    return comment_thread_summary(build_feed(spark, source_dir))


def run_approx_unique_commenters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct commenters per clip and platform."""
    return approx_unique_commenters(build_feed(spark, source_dir))


def run_comment_thread_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth and top-most reachable ancestor of every comment, by pointer jumping."""
    return comment_thread_depth(build_feed(spark, source_dir))


def run_comment_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast top comments get their first reply, per clip and platform."""
    return comment_response_time(build_feed(spark, source_dir))
