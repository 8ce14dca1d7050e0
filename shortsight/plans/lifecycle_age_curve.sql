-- Mean YouTube view change by clip age per brand.
WITH life AS (
    WITH m AS (
    SELECT snapshot_date, brand_id, channel_type, video_id, impressions, stats_source,
           views, likes, comments, shares, reach, saved
    FROM video_snapshots
),
d AS (
    SELECT *,
           CASE WHEN row_number() OVER w = 1 THEN views ELSE views - lag(views) OVER w END AS dviews
    FROM m
    WINDOW w AS (PARTITION BY brand_id, channel_type, video_id
                 ORDER BY snapshot_date ASC NULLS LAST, views ASC NULLS LAST, likes ASC NULLS LAST,
                          comments ASC NULLS LAST, shares ASC NULLS LAST, reach ASC NULLS LAST,
                          saved ASC NULLS LAST, impressions ASC NULLS LAST, stats_source ASC NULLS LAST)
),
clips AS (
    SELECT youtube_video_id, CAST(planned_publish_at AS DATE) AS publish_date
    FROM generated_videos
    WHERE youtube_video_id IS NOT NULL AND publish_status = 'published'
      AND planned_publish_at IS NOT NULL
)
SELECT d.video_id, d.snapshot_date, c.publish_date,
       CAST(d.snapshot_date - c.publish_date AS INTEGER) AS days_since_publish,
       d.dviews AS daily_views, d.brand_id
FROM d JOIN clips c ON d.video_id = c.youtube_video_id
WHERE d.channel_type = 'youtube' AND d.snapshot_date - c.publish_date >= 0
)
SELECT brand_id, days_since_publish, count(*) AS row_count,
       count(DISTINCT CASE WHEN daily_views IS NOT NULL THEN video_id END) AS videos,
       CAST(sum(daily_views) AS BIGINT) AS total_views,
       CASE WHEN count(daily_views) > 0 THEN CAST(sum(daily_views) AS DOUBLE) / count(daily_views) END AS mean_daily_views
FROM life GROUP BY brand_id, days_since_publish
