-- Minutes between planned and actual publication per brand and platform.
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
d AS (
    SELECT brand_id, platform,
           CAST(epoch_us(platform_published_at) - epoch_us(planned_publish_at) AS DOUBLE) / 60000000 AS delay_minutes
    FROM catalog WHERE planned_publish_at IS NOT NULL
)
SELECT brand_id, platform, count(*) AS publications, avg(delay_minutes) AS mean_delay_minutes,
       max(delay_minutes) AS max_delay_minutes, count(*) FILTER (WHERE delay_minutes > 60) AS late_over_hour
FROM d GROUP BY brand_id, platform
