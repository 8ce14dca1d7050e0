"""Comment feed: current fetch, prioritised clip matching, timestamps, threads."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import rows_of, ts, video, write_sources
from shortsight.plans import comments


def comment(platform, cid, **kw):
    row = {"platform": platform, "comment_id": cid, "author": "a", "text": "t",
           "status": "published", "published_at": "2024-01-05T10:00:00Z",
           "updated_at": ts("2024-01-06 00:00:00")}
    row.update(kw)
    return row


def test_match_priorities_and_recency(spark):
    videos = [
        video(10, instagram_media_id="m1", source_video_id="s1", updated_at=ts("2024-01-01 00:00:00")),
        video(11, source_video_id="s1", updated_at=ts("2024-01-03 00:00:00")),
        video(20, source_video_id="s2", updated_at=ts("2024-01-02 00:00:00")),
        video(21, source_video_id="s2", updated_at=ts("2024-01-04 00:00:00")),
        video(22, source_video_id="s2", updated_at=None),
        video(30, youtube_video_id="y3", source_video_id="s3"),
    ]
    rows = [
        comment("instagram", "c1", instagram_media_id="m1", video_id="s1"),  # media id beats source id
        comment("facebook", "c2", video_id="s2"),                            # most recently updated wins
        comment("youtube", "c3", video_id="s3"),                             # source id is no rule here
        comment("tiktok", "c4", video_id="y3"),                              # other platforms unmatched
        comment("youtube", "c5", video_id="y3"),
    ]
    src = write_sources(spark, {"generated_videos": videos, "social_comments": rows})
    got = {r["comment_id"]: (r["generated_video_id"], r["match_priority"])
           for r in rows_of(comments.run_comment_video_match(spark, src))}
    assert got == {"c1": (10, 1), "c2": (21, 2), "c3": (None, None), "c4": (None, None), "c5": (30, 1)}
    feed = {r["comment_id"]: r for r in rows_of(comments.run_social_comment_feed(spark, src))}
    assert feed["c3"]["generated_video_id"] is None and feed["c3"]["comment_video_id"] == "s3"
    assert feed["c1"]["instagram_media_id"] == "m1" and feed["c1"]["source_video_id"] == "s1"
    assert list(feed["c1"].keys()) == comments.FEED_COLUMNS


def test_latest_fetch_and_timestamp_text(spark):
    # Timestamp texts below are made up for the test, including the unreadable ones.
    rows = [
        comment("youtube", "c1", like_count=1, updated_at=ts("2024-01-06 00:00:00")),
        comment("youtube", "c1", like_count=5, updated_at=ts("2024-01-07 00:00:00")),
        comment("youtube", "c1", like_count=9, updated_at=None),
        comment("youtube", "c2", published_at="2024-01-05 10:00:00+03:00", updated_at=None),
        comment("youtube", "c2", published_at="N/A", updated_at=None, like_count=7),
        comment("youtube", "c3", published_at="05/01/2024 10:00", parent_id="c1", thread_id="c1"),
        comment("youtube", "c4", published_at="", parent_id="zz", thread_id="zz"),
        comment("youtube", "c5", published_at="2024-01-05T10:00:00.250000"),
        comment("youtube", "c6", published_at=None),
    ]
    src = write_sources(spark, {"social_comments": rows})
    feed = {r["comment_id"]: r for r in rows_of(comments.run_social_comment_feed(spark, src))}
    assert feed["c1"]["like_count"] == 5
    assert str(feed["c2"]["comment_published_at"]) == "2024-01-05 10:00:00"  # offset dropped unshifted
    assert feed["c3"]["comment_published_at"] is None and feed["c3"]["is_reply"] is True
    assert str(feed["c5"]["comment_published_at"]) == "2024-01-05 10:00:00.250000"
    assert len(feed["c1"]["comment_sk"]) == 32
    bad = sorted(r["published_at"] for r in rows_of(comments.run_comment_timestamp_quarantine(spark, src)))
    assert bad == ["", "05/01/2024 10:00", "N/A"]


def test_thread_depth_orphans_and_cycles(spark):
    rows = [comment("youtube", "t"), comment("youtube", "r1", parent_id="t"),
            comment("youtube", "r2", parent_id="r1"), comment("youtube", "o", parent_id="gone"),
            comment("youtube", "o1", parent_id="o"),
            comment("youtube", "x", parent_id="y"), comment("youtube", "y", parent_id="x"),
            comment("instagram", "r1", parent_id="t")]
    src = write_sources(spark, {"social_comments": rows})
    got = {(r["platform"], r["comment_id"]): (r["depth"], r["root_comment_id"], r["orphan"])
           for r in rows_of(comments.run_comment_thread_depth(spark, src))}
    assert got[("youtube", "t")] == (0, "t", False)
    assert got[("youtube", "r2")] == (2, "t", False)
    assert got[("youtube", "o1")] == (1, "o", True)
    assert got[("youtube", "x")] == (None, None, False)   # a cycle lacks no parent
    assert got[("instagram", "r1")] == (0, "r1", True)   # parents are looked up on the same platform


def test_activity_threads_and_moderation(spark):
    videos = [video(1, youtube_video_id="y1", brand_id="b1")]
    rows = [comment("youtube", "t", video_id="y1", author="ann", like_count=4),
            comment("youtube", "r1", video_id="y1", parent_id="t", thread_id="t", author="bob",
                    published_at="2024-01-05T11:00:00Z", moderation_flagged=True,
                    moderation_reason="spam", moderation_checked_at=ts("2024-01-05 12:00:00")),
            comment("youtube", "r2", video_id="y1", parent_id="t", thread_id="t", author="bob",
                    published_at="2024-01-06T09:00:00Z", status="deleted"),
            comment("youtube", "r3", video_id="y1", parent_id="t", thread_id="t", author="Bob ")]
    src = write_sources(spark, {"generated_videos": videos, "social_comments": rows})
    act = {r["comment_date"].isoformat(): r for r in rows_of(comments.run_comment_daily_activity(spark, src))}
    assert (act["2024-01-05"]["comments"], act["2024-01-05"]["replies"], act["2024-01-05"]["commenters"],
            act["2024-01-05"]["flagged"], act["2024-01-05"]["likes"]) == (3, 2, 3, 1, 4)
    th = rows_of(comments.run_comment_thread_summary(spark, src))[0]
    assert (th["replies"], th["repliers"], th["top_present"], str(th["last_reply_at"])) == (
        3, 2, False, "2024-01-06 09:00:00")
    mod = {r["moderation_reason"]: r for r in rows_of(comments.run_moderation_summary(spark, src))}
    assert (mod["spam"]["checked"], mod["spam"]["flagged"]) == (1, 1) and mod[None]["removed"] == 1


def test_approximate_commenters_exact_when_small(spark):
    videos = [video(1, youtube_video_id="y1")]
    rows = [comment("youtube", f"c{i}", video_id="y1", author=f"user{i % 40}") for i in range(400)]
    rows += [comment("youtube", f"d{i}", video_id="y2", author=f"user{i}") for i in range(3000)]
    rows += [comment("facebook", f"e{i}", author=None) for i in range(3)]
    src = write_sources(spark, {"generated_videos": videos, "social_comments": rows})
    found = rows_of(comments.run_approx_unique_commenters(spark, src))
    out = {r["generated_video_id"]: r for r in found if r["platform"] == "youtube"}
    assert [(r["commenters_approx"], r["comments"]) for r in found if r["platform"] == "facebook"] == [(0, 3)]
    assert out[1]["commenters_approx"] == 40 and out[1]["comments"] == 400
    assert abs(out[None]["commenters_approx"] - 3000) <= 150 and out[None]["comments"] == 3000


def test_response_time(spark):
    videos = [video(1, youtube_video_id="y1")]
    rows = [comment("youtube", "t1", video_id="y1", published_at="2024-01-05T10:00:00Z"),
            comment("youtube", "r1", video_id="y1", parent_id="t1", thread_id="t1",
                    published_at="2024-01-05T11:00:00Z"),
            comment("youtube", "r2", video_id="y1", parent_id="t1", thread_id="t1",
                    published_at="2024-01-05T10:30:00Z"),
            comment("youtube", "t2", video_id="y1", published_at="2024-01-05T12:00:00Z"),
            comment("youtube", "t3", video_id="y1", published_at="junk")]
    src = write_sources(spark, {"generated_videos": videos, "social_comments": rows})
    r = rows_of(comments.run_comment_response_time(spark, src))[0]
    assert (r["generated_video_id"], r["threads"], r["answered_threads"], r["mean_response_minutes"]) == (
        1, 2, 1, 30.0)


def test_rows_move_once_to_find_their_match(spark):
    from shortsight.operators.matching import MatchRule, best_match
    rows = spark.createDataFrame([(1, "a", "x"), (2, None, "x"), (3, "b", None), (4, None, None)],
                                 "id int, k1 string, k2 string")
    clips = spark.createDataFrame([(10, "a", "y"), (11, "c", "x"), (12, "c", "x")], "clip int, c1 string, c2 string")
    rules = [MatchRule(1, F.lit(True), "k1", "c1"), MatchRule(2, F.lit(True), "k2", "c2")]
    matched = best_match(rows, clips, rules, [F.col("clip").desc()], ["clip"], keys_from=rows.where("id < 4"))
    got = {r["id"]: (r["match"] and r["match"]["clip"], r["match_priority"]) for r in matched.collect()}
    assert got == {1: (10, 1), 2: (12, 2), 3: (None, None), 4: (None, None)}
