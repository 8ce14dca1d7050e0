"""Subscriber growth, weekly growth, content types and subscriber reconciliation."""

from __future__ import annotations

from builders import day, rows_of, ts, write_sources
from shortsight.plans import channels, checks


def subs(d, exact=None, plain=None, rounded=None, net=None, **kw):
    row = {"snapshot_date": day(d), "effective_at": ts(f"{d} 12:00:00"), "channel_type": "youtube",
           "channel_id": "ch1", "channel_name": "one", "brand_id": "b1", "subscriber_count_exact": exact,
           "subscriber_count": plain, "subscriber_count_api_rounded": rounded, "subscribers_net": net}
    row.update(kw)
    return row


def test_levels_and_deltas(spark):
    rows = [subs("2024-01-01", None, 100, 100, None), subs("2024-01-02", 105, 100, 100, None),
            subs("2024-01-03", None, None, 110, 2)]
    src = write_sources(spark, {"channel_subscribers": rows})
    out = rows_of(channels.run_channel_daily_growth(spark, src))
    assert [r["snapshot_date"] for r in out] == [day("2024-01-03"), day("2024-01-02"), day("2024-01-01")]
    assert [(r["subscriber_count"], r["prev_subscriber_count"], r["daily_subscriber_delta"])
            for r in reversed(out)] == [(100, None, None), (105, 100, 5), (110, 105, 2)]


def test_weekly_growth(spark):
    rows = [subs("2024-01-01", 100), subs("2024-01-01", 103, effective_at=ts("2024-01-01 18:00:00")),
            subs("2024-01-04", 120), subs("2024-01-07", 130), subs("2024-01-08", 131)]
    src = write_sources(spark, {"channel_subscribers": rows})
    out = rows_of(channels.run_channel_growth_weekly(spark, src), ["week_start"])
    assert [(r["week_start"], r["opening_level"], r["closing_level"], r["net_change"], r["days"])
            for r in out] == [(day("2024-01-01"), 103, 130, 27, 3), (day("2024-01-08"), 131, 131, 0, 1)]


def test_content_types_latest_fetch(spark):
    def ct(t, views, fetched, channel="c1"):
        return {"brand_id": "b1", "owner_user_id": "u1", "channel_id": channel, "metric_date": day("2024-01-05"),
                "creator_content_type": t, "views": views, "fetched_at": fetched}
    rows = [ct("shorts", 10, ts("2024-01-05 08:00:00")), ct("SHORTS", 12, ts("2024-01-05 16:00:00")),
            ct("STORY", 3, ts("2024-01-05 16:00:00"))]
    src = write_sources(spark, {"yt_content_types": rows})
    r = rows_of(channels.run_brand_content_type_daily(spark, src))[0]
    assert (r["shorts_views"], r["vod_views"], r["live_views"]) == (12, 0, 0)
    src = write_sources(spark, {"yt_content_types": rows + [ct("Shorts", 7, None)]})
    mart = channels.brand_content_type_daily(channels.load(spark, src, "yt_content_types"))
    assert rows_of(mart)[0]["shorts_views"] == 7   # a NULL fetch time ranks as the latest
    assert checks.content_type_daily_check(mart).count() == 0


def test_subscriber_reconciliation(spark):
    ret = [{"snapshot_date": day("2024-01-05"), "video_id": "y1", "brand_id": "b1", "subscribers_gained": 3},
           {"snapshot_date": day("2024-01-05"), "video_id": "y2", "brand_id": "b1", "subscribers_gained": None},
           {"snapshot_date": day("2024-01-06"), "video_id": "y1", "brand_id": "b1", "subscribers_gained": 1}]
    sub = [subs("2024-01-05", 100, subscribers_gained=4), subs("2024-01-05", 100, subscribers_gained=9,
                                                               effective_at=ts("2024-01-05 01:00:00")),
           subs("2024-01-07", 100, subscribers_gained=2)]
    src = write_sources(spark, {"yt_video_retention": ret, "channel_subscribers": sub})
    out = {r["snapshot_date"]: r for r in rows_of(channels.run_subscriber_gain_reconcile(spark, src))}
    assert (out[day("2024-01-05")]["clip_subscribers_gained"], out[day("2024-01-05")]["channel_subscribers_gained"],
            out[day("2024-01-05")]["difference"]) == (3, 4, 1)
    assert out[day("2024-01-06")]["channel_subscribers_gained"] is None
    assert out[day("2024-01-07")]["difference"] is None


def test_weekly_content_mix(spark):
    def ct(d, t, views):
        return {"brand_id": "b1", "owner_user_id": "u1", "channel_id": "c1", "metric_date": day(d),
                "creator_content_type": t, "views": views, "fetched_at": ts(f"{d} 16:00:00")}
    rows = [ct("2024-01-01", "SHORTS", 10), ct("2024-01-03", "SHORTS", 5), ct("2024-01-03", "VIDEO_ON_DEMAND", 5),
            ct("2024-01-08", "LIVE_STREAM", 0)]
    src = write_sources(spark, {"yt_content_types": rows})
    out = {r["week_start"]: r for r in rows_of(channels.run_channel_content_type_mix_weekly(spark, src))}
    w1 = out[day("2024-01-01")]
    assert (w1["days"], w1["shorts_views"], w1["shorts_share"], w1["vod_share"], w1["live_share"]) == (
        2, 15, 0.75, 0.25, 0.0)
    assert out[day("2024-01-08")]["shorts_share"] is None
