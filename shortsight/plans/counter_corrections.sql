-- Observations below the previous non-NULL observation of the same series and metric.
WITH pds_raw AS (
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
pds AS (
    SELECT * EXCLUDE (rn, snapshot_date) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY brand_id, platform, platform_video_id, metric_date
            ORDER BY effective_at DESC NULLS LAST, snapshot_date DESC NULLS FIRST,
                     lifetime_views DESC NULLS LAST, lifetime_likes DESC NULLS LAST,
                     lifetime_comments DESC NULLS LAST, stats_source DESC NULLS LAST) AS rn
        FROM pds_raw
    ) x WHERE rn = 1
),
p AS (
    SELECT *,
           last_value(lifetime_views IGNORE NULLS) OVER w AS pv,
           last_value(lifetime_likes IGNORE NULLS) OVER w AS pl,
           last_value(lifetime_comments IGNORE NULLS) OVER w AS pc,
           max(CASE WHEN lifetime_views IS NOT NULL THEN metric_date END) OVER w AS pv_date,
           max(CASE WHEN lifetime_likes IS NOT NULL THEN metric_date END) OVER w AS pl_date,
           max(CASE WHEN lifetime_comments IS NOT NULL THEN metric_date END) OVER w AS pc_date
    FROM pds
    WINDOW w AS (PARTITION BY brand_id, platform, platform_video_id ORDER BY metric_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
l AS (
    SELECT brand_id, platform, platform_video_id, metric_date, 'views' AS metric, lifetime_views AS value,
           pv AS previous_value, pv_date AS previous_date FROM p
    UNION ALL
    SELECT brand_id, platform, platform_video_id, metric_date, 'likes', lifetime_likes, pl, pl_date FROM p
    UNION ALL
    SELECT brand_id, platform, platform_video_id, metric_date, 'comments', lifetime_comments, pc, pc_date FROM p
)
SELECT *, previous_value - value AS drop_amount FROM l
WHERE value IS NOT NULL AND value < previous_value
