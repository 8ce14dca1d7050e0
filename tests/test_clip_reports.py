"""Reports by clip age, status stays and the weekly brand report, against plain recounts."""

from __future__ import annotations

import datetime as dt
import math
from statistics import median

import pandas as pd

from builders import day, rows_of, ts
from jobs_index import job
from shortsight.plans import clip_age, videos


def _ages(spark, clips):
    """views_by_age rows of made-up publications: (id, publish day, views by age)."""
    rows = [("b", k, "youtube", published, published + dt.timedelta(age), views, age)
            for k, published, by_age in clips for age, views in by_age.items()]
    return spark.createDataFrame(rows, "brand_id string, generated_video_id bigint, platform string, "
                                 "platform_publish_date date, metric_date date, views bigint, age_days int")


def test_forecast_learns_growth_but_nothing_from_later_days(spark):
    start = day("2026-02-01")
    old = [(k, start - dt.timedelta(40 + k % 9), {
        1: 10 * k + k % 5, 3: 30 * k + k % 11, 5: 50 * k + k % 7 * 3, 7: 70 * k + k % 3 * 9, 30: 140 * k + k % 13 * k})
           for k in range(1, 90)]
    late = [(500 + k, start - dt.timedelta(20), {7: 100, 30: 10_000_000}) for k in range(50)]  # day 30 is after start
    new = [(900, start, {1: 100, 3: 300, 5: 500, 7: 700}), (901, start, {3: 5}), (902, start, {7: 0, 30: 50})]

    def forecast(clips):
        return {r["generated_video_id"]: r for r in rows_of(clip_age.forecast_views(_ages(spark, clips), start))}

    first = forecast(old + new)
    assert set(first) == {900, 902} and first[902]["views_30"] == 50 and first[900]["views_30"] is None
    assert 1200 < first[900]["predicted_views_30"] < 1600 and first[902]["predicted_views_30"] >= 0
    second = forecast(old + late + new[:2] + [(902, start, {7: 0, 30: 999_999})])
    # The optimiser sums in the order of the tasks, so the last digits may differ.
    for k in first:
        assert math.isclose(second[k]["predicted_views_30"], first[k]["predicted_views_30"], rel_tol=1e-6, abs_tol=1e-6)
    # Too few to fit: the median growth, that of the second publication.
    assert math.isclose(forecast(old[:3] + new)[900]["predicted_views_30"] + 1, 701 * 285 / 159, rel_tol=1e-6)
    assert forecast(new)[900]["predicted_views_30"] is None


def test_forecast_beats_the_first_week_itself(spark, sf001):
    rows = [r for r in rows_of(job("views_forecast")(spark, sf001)) if r["views_30"] is not None]

    def error(value):
        return sum(abs(math.log((value(r) + 1) / (r["views_30"] + 1))) for r in rows)

    assert rows and error(lambda r: r["predicted_views_30"]) < error(lambda r: r["views_7"])


def _recount_peers(rows):
    peers, latest = {}, {}
    for r in rows:
        peers.setdefault((r["brand_id"], r["platform"], r["age_days"]), []).append(r["views"])
        key = r["generated_video_id"], r["platform"]
        if key not in latest or r["metric_date"] > latest[key]["metric_date"]:
            latest[key] = r
    out = {}
    for key, r in latest.items():
        own = peers[r["brand_id"], r["platform"], r["age_days"]]
        out[key] = (r["age_days"], r["views"], len(own), float(median(own)), 1 + sum(v > r["views"] for v in own))
    return out


def test_benchmark_equals_a_recount_with_ties_and_lone_clips(spark, sf001):
    start = day("2026-01-01")
    views = [0, 0, 5, 5, 5, 9, 10, 11, 99, 100, 127, 128, 1000, 1023, 1024, 10**12, -3]
    small = _ages(spark, [(k, start, {0: v, 3 + k % 2: v}) for k, v in enumerate(views)] + [(99, start, {77: 4})])
    real = clip_age.views_by_age(job("short_daily_gains")(spark, sf001))
    for by_age in (small, real):
        found = {(r["generated_video_id"], r["platform"]): (r["age_days"], r["views"], r["peers"], r["typical_views"],
                                                            r["position"])
                 for r in rows_of(clip_age.age_benchmark(by_age))}
        assert found == _recount_peers(rows_of(by_age))


def test_cohorts_equal_a_recount(spark, sf001):
    catalog = job("published_platform_catalog")(spark, sf001).toPandas()
    gains = job("observed_daily_gains")(spark, sf001).toPandas()
    clips = catalog.drop_duplicates("generated_video_id").set_index("generated_video_id")
    published = pd.to_datetime(clips.canonical_publish_date)
    week = published - pd.to_timedelta(published.dt.weekday, "D")
    size = week.groupby([clips.brand_id, week]).size()
    seen = gains[gains.views_gain.notna()].groupby(["generated_video_id", "metric_date"]).views_gain.max().reset_index()
    seen["n"] = (pd.to_datetime(seen.metric_date) - seen.generated_video_id.map(published)).dt.days
    seen["key"] = list(zip(seen.generated_video_id.map(clips.brand_id), seen.generated_video_id.map(week).dt.date, seen.n))
    expected = {k: (int(size[k[0], pd.Timestamp(k[1])]), len(g), int((g.views_gain >= 1).sum()))
                for k, g in seen.groupby("key")}
    found = rows_of(job("clip_cohort_retention")(spark, sf001))
    assert {(r["brand_id"], r["publish_week"], r["days_since_publish"]):
            (r["cohort_clips"], r["measured_clips"], r["gaining_clips"]) for r in found} == expected
    assert all(r["gaining_clips"] <= r["measured_clips"] <= r["cohort_clips"] for r in found)


def test_stays_join_versions_of_equal_status(spark):
    hours = [ts(f"2026-01-01 {h}:00:00") for h in (10, 12, 15, 18, 19, 20)]
    states = ["not_ready", "not_ready", "published", None, None, "published"]
    rows = [(1, s, a, b) for s, a, b in zip(states, hours, [*hours[1:], None], strict=True)] + [(2, None, hours[0], None)]
    history = spark.createDataFrame(rows, "id bigint, publish_status string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = [tuple(r.values()) for r in rows_of(videos.publish_status_timeline(history), ["generated_video_id", "stay_number"])]
    assert found == [
        (1, 1, "not_ready", hours[0], hours[2], "published", 5.0), (1, 2, "published", hours[2], hours[3], None, 3.0),
        (1, 3, None, hours[3], hours[5], "published", 2.0), (1, 4, "published", hours[5], None, None, None),
        (2, 1, None, hours[0], None, None, None)]


def test_weekly_report_adds_up(spark, sf001):
    report = job("brand_weekly_report")(spark, sf001).toPandas()
    gains = job("observed_daily_gains")(spark, sf001).toPandas()
    catalog = job("published_platform_catalog")(spark, sf001).toPandas()
    feed = job("social_comment_feed")(spark, sf001).toPandas()
    growth = job("channel_growth_weekly")(spark, sf001).toPandas()
    assert report.views_gained.sum() == gains.views_gain.sum() and report.likes_gained.sum() == gains.likes_gain.sum()
    assert report.clips_published.sum() == catalog.generated_video_id.nunique()
    assert report.comments_received.sum() == (feed.brand_id.notna() & feed.comment_published_at.notna()).sum()
    assert report.subscribers_net.sum() == growth[growth.brand_id.notna()].net_change.sum()
    day_of = pd.to_datetime(gains.metric_date)
    gains["week"] = (day_of - pd.to_timedelta(day_of.dt.weekday, "D")).dt.date
    by_clip = gains[gains.views_gain.notna()].groupby(["brand_id", "week", "generated_video_id"]).views_gain.sum().reset_index()
    best = by_clip.sort_values(["views_gain", "generated_video_id"], ascending=[False, True]).drop_duplicates(["brand_id", "week"])
    expected = {(r.brand_id, r.week): (r.generated_video_id, r.views_gain) for r in best.itertuples()}
    found = report[report.best_clip_id.notna()]
    assert {(r.brand_id, r.week_start): (r.best_clip_id, r.best_clip_views) for r in found.itertuples()} == expected
