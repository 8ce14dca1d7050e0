-- Traffic total, retention views and the lifetime counter per day and YouTube video.
WITH t AS (SELECT snapshot_date, video_id, CAST(sum(views) AS BIGINT) AS traffic_views
           FROM yt_traffic_sources GROUP BY 1, 2),
r AS (SELECT snapshot_date, video_id, CAST(max(views) AS BIGINT) AS retention_views
      FROM yt_video_retention GROUP BY 1, 2),
s AS (SELECT snapshot_date, video_id, views AS lifetime_views FROM (
          SELECT *, row_number() OVER (PARTITION BY snapshot_date, video_id
                                       ORDER BY effective_at DESC NULLS LAST, views DESC NULLS LAST) AS rn
          FROM video_snapshots WHERE channel_type = 'youtube') x WHERE rn = 1),
b AS (SELECT coalesce(t.snapshot_date, r.snapshot_date) AS snapshot_date,
             coalesce(t.video_id, r.video_id) AS video_id, t.traffic_views, r.retention_views
      FROM t FULL JOIN r ON t.snapshot_date = r.snapshot_date AND t.video_id = r.video_id)
SELECT b.snapshot_date, b.video_id, b.traffic_views, b.retention_views, s.lifetime_views,
       b.traffic_views - b.retention_views AS traffic_minus_retention
FROM b LEFT JOIN s ON s.snapshot_date = b.snapshot_date AND s.video_id = b.video_id
