"""Traffic mix, weighted retention, insights and the scorecard."""

from __future__ import annotations

from builders import day, dec, rows_of, ts, video, write_sources
from shortsight.plans import checks, youtube


def traffic(video_id, d, source, views, **kw):
    row = {"snapshot_date": day(d), "video_id": video_id, "generated_video_id": 1,
           "owner_user_id": "u1", "brand_id": "b1", "traffic_source_type": source, "views": views,
           "fetched_at": ts("2024-01-06 00:00:00")}
    row.update(kw)
    return row


def retention(video_id, d, views, pct, dur=None, subs=None, **kw):
    row = {"snapshot_date": day(d), "video_id": video_id, "generated_video_id": 1,
           "owner_user_id": "u1", "brand_id": "b1", "views": views,
           "average_view_percentage": None if pct is None else dec(pct),
           "average_view_duration_seconds": None if dur is None else dec(dur),
           "subscribers_gained": subs, "fetched_at": ts("2024-01-07 00:00:00")}
    row.update(kw)
    return row


def test_traffic_mix_shares_and_label(spark):
    rows = [traffic("y1", "2024-01-05", "SHORTS", 60), traffic("y1", "2024-01-05", "NOTIFICATION", 10),
            traffic("y1", "2024-01-05", "YT_SEARCH", 20), traffic("y1", "2024-01-05", "EXT_URL", 10)]
    src = write_sources(spark, {"yt_traffic_sources": rows})
    r = rows_of(youtube.run_video_traffic_mix(spark, src))[0]
    assert (r["algorithm_pct"], r["search_pct"], r["subscriber_pct"], r["discovery_label"]) == (
        70.0, 20.0, 0.0, "mixed")
    rows = [traffic("y2", "2024-01-05", "SHORTS", 71), traffic("y2", "2024-01-05", "PLAYLIST", 29),
            traffic("y3", "2024-01-05", "YT_SEARCH", 20), traffic("y3", "2024-01-05", "EXT_URL", 11),
            traffic("y3", "2024-01-05", "SHORTS", 69), traffic("y4", "2024-01-05", "SHORTS", 1),
            traffic("y4", "2024-01-06", "SUBSCRIBER", 2)]
    src = write_sources(spark, {"yt_traffic_sources": rows})
    out = {r["video_id"]: r for r in rows_of(youtube.run_video_traffic_mix(spark, src))}
    assert out["y2"]["discovery_label"] == "algorithm_driven" and out["y2"]["other_views"] == 29
    assert out["y3"]["discovery_label"] == "demand_driven"
    assert out["y4"]["algorithm_pct"] == 33.3 and out["y4"]["subscriber_pct"] == 66.7


def test_weighted_retention_rounds_exactly(spark):
    rows = [retention("y1", "2024-01-01", 10, 80), retention("y1", "2024-01-02", 30, 73.4),
            retention("y1", "2024-01-03", 5, 120),
            retention("y2", "2024-01-01", 10, 80), retention("y2", "2024-01-02", 30, 73.36),
            retention("y3", "2024-01-01", 3, None, subs=None)]
    src = write_sources(spark, {"yt_video_retention": rows})
    out = {r["video_id"]: r for r in rows_of(youtube.run_video_weighted_retention(spark, src))}
    assert (out["y1"]["avg_retention_pct"], out["y1"]["retention_tier"], out["y1"]["ever_looped"]) == (
        75.1, "high", True)
    assert (out["y2"]["avg_retention_pct"], out["y2"]["retention_tier"]) == (75.0, "mid")
    assert out["y3"]["avg_retention_pct"] is None and out["y3"]["ever_looped"] is None
    assert out["y3"]["total_subs_gained"] is None


def test_summary_without_analytics_and_duplicate_rows(spark):
    videos = [video(1, youtube_video_id="y1", raw_plan_entry_json='{"start":"2.5","end":47.75}'),
              video(2, youtube_video_id="y2", raw_plan_entry_json='{"start": 1, "end"'),
              video(3, youtube_video_id="y2", raw_plan_entry_json=None)]
    src = write_sources(spark, {"generated_videos": videos})
    out = {(r["youtube_video_id"], r["video_duration_sec"]): r
           for r in rows_of(youtube.run_video_performance_summary(spark, src))}
    r = out[("y1", 45.3)]
    assert (r["total_views"], r["algorithm_pct"], r["discovery_label"], r["retention_tier"],
            r["ever_looped"], r["days_with_data"]) == (0, None, "mixed", None, False, 0)
    assert len(out) == 2 and ("y2", None) in out
    marts = {"video_dimension": youtube.video_dimension(youtube.load(spark, src, "generated_videos")),
             "social_comment_feed": spark.createDataFrame([], "comment_sk string"),
             "video_performance_summary": youtube.build_summary(spark, src)}
    dup = rows_of(checks.column_unique_check(marts))
    assert [(d["mart_name"], d["value"], d["row_count"]) for d in dup] == [
        ("video_performance_summary", "y2", 2)]


def test_insights_completeness_and_bucket_check(spark):
    ret = [retention("y1", "2024-01-05", 10, 50), retention("y1", "2024-01-06", 12, 50)]
    tr = [traffic("y1", "2024-01-05", "SHORTS", 9), traffic("y1", "2024-01-05", None, 4),
          traffic("y1", "2024-01-07", "SHORTS", 3)]
    videos = [video(1, youtube_video_id="y1", generated_title="t1", brand_id="b1")]
    src = write_sources(spark, {"yt_video_retention": ret, "yt_traffic_sources": tr,
                                "generated_videos": videos})
    ins = {r["metric_date"]: r for r in rows_of(youtube.run_youtube_insights_daily(spark, src))}
    assert ins[day("2024-01-05")]["completeness_status"] == "complete"
    assert ins[day("2024-01-06")]["completeness_status"] == "partial"
    assert ins[day("2024-01-07")]["completeness_status"] == "pending"
    d5 = ins[day("2024-01-05")]
    assert (d5["source_attributed_views"], d5["other_views"], d5["generated_title"]) == (13, None, "t1")
    bad = rows_of(checks.insights_traffic_reconcile_check(youtube.build_insights(spark, src)))
    assert [(b["bucket_sum"], b["source_attributed_views"]) for b in bad] == [(9, 13)]


def test_loops_and_quantiles(spark):
    rows = [retention("y1", f"2024-01-{d:02d}", 10, p) for d, p in ((1, 90), (2, 101), (3, 130), (4, None))]
    rows += [retention("y2", f"2024-01-{d:02d}", 10, d, brand_id="b2") for d in range(1, 31)]
    src = write_sources(spark, {"yt_video_retention": rows})
    loops = rows_of(youtube.run_loop_video_report(spark, src))
    assert [(r["video_id"], r["loop_days"], r["first_loop_date"], float(r["peak_percentage"]),
             r["days_measured"]) for r in loops] == [("y1", 2, day("2024-01-02"), 130.0, 3)]
    q = {r["brand_id"]: r for r in rows_of(youtube.run_approx_retention_quantiles(spark, src))}
    assert q["b2"]["row_count"] == 30 and q["b2"]["p50"] in (15.0, 16.0) and q["b2"]["p90"] in (27.0, 28.0)


def test_retention_by_age(spark):
    videos = [video(1, youtube_video_id="y1", brand_id="b1", planned_publish_at=ts("2024-01-01 05:00:00")),
              video(2, youtube_video_id="y1", brand_id="b1", planned_publish_at=ts("2024-01-01 05:00:00"),
                    updated_at=ts("2023-12-01 00:00:00")),
              # the newest version of this clip is not published, so an older one does not count
              video(3, youtube_video_id="y3", planned_publish_at=ts("2024-01-01 05:00:00")),
              video(3, youtube_video_id="y3", planned_publish_at=ts("2024-01-01 05:00:00"),
                    publish_status="failed", updated_at=ts("2024-02-01 00:00:00"))]
    rows = [retention("y3", "2024-01-02", 10, 70), retention("y1", "2024-01-01", 10, 80), retention("y1", "2024-01-03", 10, 60),
            retention("y1", "2024-01-03", 5, 10), retention("y1", "2023-12-31", 10, 50)]
    src = write_sources(spark, {"generated_videos": videos, "yt_video_retention": rows})
    out = {r["days_since_publish"]: r for r in rows_of(youtube.run_retention_by_age(spark, src))}
    assert sorted(out) == [0, 2]
    assert (out[0]["avg_retention_pct"], out[2]["avg_retention_pct"], out[2]["row_count"]) == (80.0, 60.0, 2)


def test_quantile_ranks_within_one_percent(spark):
    import random
    rng = random.Random(7)
    values = [round(rng.uniform(0, 150), 6) for _ in range(5000)]
    rows = [retention(f"v{i % 50}", "2024-01-01", 10, v, brand_id="b1") for i, v in enumerate(values)]
    src = write_sources(spark, {"yt_video_retention": rows})
    q = rows_of(youtube.run_approx_retention_quantiles(spark, src))[0]
    ordered = sorted(values)
    for p, got in ((0.5, q["p50"]), (0.9, q["p90"])):
        assert got in ordered
        rank = ordered.index(got)
        assert abs(rank - p * len(ordered)) <= 0.01 * len(ordered)
