-- View-weighted retention (views > 5) by days since the planned publish date, per brand.
WITH current_versions AS (
    SELECT * FROM generated_videos WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, brand_id, source_video_id,
                 publish_status, primary_publish_platform, youtube_video_id, instagram_media_id,
                 facebook_video_id, tiktok_video_id, planned_publish_at) = 1
),
clips AS (
    SELECT youtube_video_id, brand_id, CAST(planned_publish_at AS DATE) AS publish_date FROM (
        SELECT *, row_number() OVER (PARTITION BY youtube_video_id
                                     ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, id ASC) AS rn
        FROM current_versions
        WHERE youtube_video_id IS NOT NULL AND publish_status = 'published' AND planned_publish_at IS NOT NULL
    ) x WHERE rn = 1
),
aged AS (
    SELECT r.*, c.brand_id AS clip_brand_id, CAST(r.snapshot_date - c.publish_date AS INTEGER) AS days_since_publish
    FROM yt_video_retention r JOIN clips c ON c.youtube_video_id = r.video_id
    WHERE r.snapshot_date - c.publish_date >= 0
),
s AS (
    SELECT clip_brand_id AS brand_id, days_since_publish, count(*) AS row_count,
           count(DISTINCT video_id) AS videos,
           sum(CASE WHEN views > 5 AND average_view_percentage IS NOT NULL
                    THEN CAST(average_view_percentage * 1000000 AS HUGEINT) * views END) AS pn,
           sum(CASE WHEN views > 5 AND average_view_percentage IS NOT NULL THEN CAST(views AS HUGEINT) END) AS pd
    FROM aged GROUP BY 1, 2
)
SELECT brand_id, days_since_publish, row_count, videos,
       CAST(CASE WHEN pd <> 0 THEN (20 * pn + 1000000 * pd) // (2000000 * pd) END AS DOUBLE) / 10 AS avg_retention_pct
FROM s
