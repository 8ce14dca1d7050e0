-- Latest lifetime views of each published clip per platform, side by side.
WITH dim AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT id AS generated_video_id, *,
               row_number() OVER (
                   PARTITION BY id
                   ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                            brand_id ASC NULLS LAST, source_video_id ASC NULLS LAST,
                            publish_status ASC NULLS LAST, primary_publish_platform ASC NULLS LAST,
                            youtube_video_id ASC NULLS LAST, instagram_media_id ASC NULLS LAST,
                            facebook_video_id ASC NULLS LAST, tiktok_video_id ASC NULLS LAST,
                            planned_publish_at ASC NULLS LAST, published_at ASC NULLS LAST,
                            youtube_published_at ASC NULLS LAST, instagram_published_at ASC NULLS LAST,
                            facebook_published_at ASC NULLS LAST, tiktok_published_at ASC NULLS LAST,
                            generated_title ASC NULLS LAST, created_at ASC NULLS LAST,
                            updated_at ASC NULLS LAST) AS rn
        FROM generated_videos WHERE id IS NOT NULL
    ) x WHERE rn = 1
),
pub AS (
    SELECT *, least(youtube_published_at, instagram_published_at, facebook_published_at)
               AS canonical_published_at
    FROM dim WHERE brand_id IS NOT NULL AND publish_status = 'published'
),
plat AS (
    SELECT *, 'youtube' AS platform, youtube_video_id AS platform_video_id,
           youtube_published_at AS platform_published_at FROM pub
    UNION ALL
    SELECT *, 'instagram', instagram_media_id, instagram_published_at FROM pub
    UNION ALL
    SELECT *, 'facebook', facebook_video_id, facebook_published_at FROM pub
),
catalog AS (
    SELECT brand_id, generated_video_id, source_video_id, generated_title, platform,
           platform_video_id, youtube_video_id, instagram_media_id, facebook_video_id,
           platform_published_at, canonical_published_at,
           CAST((platform_published_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE)
               AS platform_publish_date,
           CAST((canonical_published_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE)
               AS canonical_publish_date,
           planned_publish_at, publish_status
    FROM plat
    WHERE platform_video_id IS NOT NULL AND platform_published_at IS NOT NULL
),
pds_raw AS (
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
series_latest AS (
    SELECT brand_id, platform, platform_video_id, lifetime_views AS latest_views FROM (
        SELECT *, row_number() OVER (PARTITION BY brand_id, platform, platform_video_id
                                     ORDER BY metric_date DESC) AS rn
        FROM pds WHERE lifetime_views IS NOT NULL
    ) x WHERE rn = 1
),
cross_views AS (
    SELECT c.generated_video_id, c.brand_id,
           max(CASE WHEN c.platform = 'youtube' THEN s.latest_views END) AS youtube_views,
           max(CASE WHEN c.platform = 'instagram' THEN s.latest_views END) AS instagram_views,
           max(CASE WHEN c.platform = 'facebook' THEN s.latest_views END) AS facebook_views,
           CAST(count(*) AS INTEGER) AS platforms_published
    FROM catalog c
    LEFT JOIN series_latest s ON s.brand_id = c.brand_id AND s.platform = c.platform
                             AND s.platform_video_id = c.platform_video_id
    GROUP BY c.generated_video_id, c.brand_id
)
SELECT generated_video_id, brand_id, youtube_views, instagram_views, facebook_views,
       CAST(coalesce(youtube_views, 0) + coalesce(instagram_views, 0) + coalesce(facebook_views, 0) AS BIGINT)
           AS total_views,
       platforms_published
FROM cross_views
