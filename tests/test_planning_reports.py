"""Source coverage and the moderation backlog, against plain recounts."""

from __future__ import annotations

import random
from collections import Counter

from builders import rows_of, ts
from jobs_index import job
from shortsight.plans import comments, timeline


def _stretches(clips):
    """Recount in whole seconds: (source, number) -> start, end, clips, published, recut, views."""
    out = {}
    for source in {c[1] for c in clips}:
        own = sorted((c for c in clips if c[1] == source), key=lambda c: (c[3], c[4]))
        groups, end = [], None
        for c in own:
            if end is None or c[3] > end:
                groups.append([])
            groups[-1].append(c)
            end = max(c[4], end or c[4])
        for k, group in enumerate(groups, 1):
            held = Counter(s for c in group for s in range(c[3], c[4]))
            out[source, k] = (group[0][3], max(c[4] for c in group), len(group), sum(c[2] == "published" for c in group),
                              sum(n > 1 for n in held.values()), sum(c[0] for c in group if c[0] % 3))
    return out


def test_stretches_equal_a_recount(spark):
    own = random.Random(4)
    clips = [(1, "a", "published", 10, 40), (2, "a", None, 30, 50), (3, "a", "failed", 60, 80), (4, "t", "x", 0, 5),
             (5, "t", "published", 5, 9), (6, "A", "x", 7, 400), (7, "A", "x", 7, 400), (8, "A", "x", 390, 395)]
    for k in range(9, 300):
        start = own.randrange(4000)
        clips.append((k, own.choice("pqr"), own.choice(["published", "failed"]), start, start + own.choice([1, 20, 200])))
    spans = spark.createDataFrame(clips, "generated_video_id bigint, source_video_id string, publish_status string, "
                                  "start int, end int").selectExpr(
        "generated_video_id", "source_video_id", "publish_status", "cast(start as decimal(30,9)) start",
        "cast(end as decimal(30,9)) end")
    views = spark.createDataFrame([(k, k) for k, *_ in clips if k % 3], "generated_video_id bigint, total_views bigint")
    found = rows_of(timeline.source_timeline_coverage(spans, views))
    assert {(r["source_video_id"], r["stretch_number"]): tuple(r.values())[2:] for r in found} == _stretches(clips)


def test_every_clip_lies_in_one_stretch(spark, sf0001):
    found = rows_of(job("source_timeline_coverage")(spark, sf0001))
    lengths = job("clip_durations")(spark, sf0001).where("video_duration_sec > 0").join(
        job("video_dimension")(spark, sf0001).where("source_video_id is not null"), "generated_video_id")
    assert found and sum(r["clips"] for r in found) == lengths.count()


def test_backlog_counts_decisions_on_equal_texts_and_names(spark):
    # Comments made up for this test.
    when = ts("2026-01-01 00:00:00")
    rows = [("youtube", "1", "Buy  NOW ", "ann", None, None, None), ("youtube", "2", "buy now", "ann", "deleted", True, when),
            ("facebook", "3", "\tBUY now", "ann", "published", False, when), ("facebook", "4", " 　", None, "published", None, None),
            ("facebook", "5", "", None, "published", True, when), ("youtube", "6", None, "Ann", "hidden", None, None),
            ("youtube", "7", "ÄRGER", "Ann", "published", None, None), ("tiktok", "8", "ärger", "x", None, None, when)]
    feed = spark.createDataFrame([(*r, "b", 1) for r in rows], "platform string, comment_id string, comment_text string, "
                                 "commenter_name string, comment_status string, moderation_flagged boolean, "
                                 "moderation_checked_at timestamp_ntz, brand_id string, generated_video_id bigint")
    found = {r["comment_id"]: tuple(r.values())[4:] for r in rows_of(comments.moderation_backlog(feed))}
    assert found == {"1": (2, 1, 1, 1), "4": (0, 0, 0, 0), "7": (1, 0, 0, 0)}


def test_backlog_holds_each_open_comment_once(spark, sf0001):
    found = job("moderation_backlog")(spark, sf0001).toPandas()
    feed = job("social_comment_feed")(spark, sf0001).toPandas()
    open_ = feed[feed.moderation_checked_at.isna() & ~feed.comment_status.isin(["deleted", "hidden"])]
    assert sorted(zip(found.platform, found.comment_id)) == sorted(zip(open_.platform, open_.comment_id))
    past = feed[feed.moderation_checked_at.notna() & feed.commenter_name.notna()].groupby(["platform", "commenter_name"]).size()
    names = open_[open_.commenter_name.notna()]
    assert found.same_commenter_checked.sum() == sum(past.get(k, 0) for k in zip(names.platform, names.commenter_name))
