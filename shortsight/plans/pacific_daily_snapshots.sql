-- Latest snapshot per brand, platform, platform video and Pacific day.
WITH r AS (
    SELECT brand_id, channel_type AS platform, video_id AS platform_video_id,
           coalesce(CAST((effective_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE),
                    snapshot_date) AS metric_date,
           effective_at, snapshot_date,
           CASE WHEN channel_type = 'instagram' THEN coalesce(views, impressions) ELSE views END AS lifetime_views,
           likes AS lifetime_likes, comments AS lifetime_comments, stats_source
    FROM video_snapshots
    WHERE brand_id IS NOT NULL AND video_id IS NOT NULL
      AND channel_type IN ('youtube', 'instagram', 'facebook')
),
k AS (
    SELECT *, row_number() OVER (
        PARTITION BY brand_id, platform, platform_video_id, metric_date
        ORDER BY effective_at DESC NULLS LAST, snapshot_date DESC NULLS FIRST,
                 lifetime_views DESC NULLS LAST, lifetime_likes DESC NULLS LAST,
                 lifetime_comments DESC NULLS LAST, stats_source DESC NULLS LAST) AS rn
    FROM r
)
SELECT brand_id, platform, platform_video_id, metric_date, effective_at, lifetime_views,
       lifetime_likes, lifetime_comments, stats_source
FROM k WHERE rn = 1
