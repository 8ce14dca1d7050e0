-- Type-2 history: one version per clip id and distinct non-NULL update time, closed by the next one.
WITH v AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT id, brand_id, source_video_id, source_channel_type, generation_status, publish_status,
               planned_publish_at, published_at, youtube_published_at, instagram_published_at,
               facebook_published_at, tiktok_published_at, primary_publish_platform, generated_title,
               created_at, updated_at,
               row_number() OVER (
                   PARTITION BY id, updated_at
                   ORDER BY brand_id ASC NULLS LAST, source_video_id ASC NULLS LAST,
                            source_channel_type ASC NULLS LAST, generation_status ASC NULLS LAST,
                            publish_status ASC NULLS LAST, planned_publish_at ASC NULLS LAST,
                            published_at ASC NULLS LAST, youtube_published_at ASC NULLS LAST,
                            instagram_published_at ASC NULLS LAST, facebook_published_at ASC NULLS LAST,
                            tiktok_published_at ASC NULLS LAST, primary_publish_platform ASC NULLS LAST,
                            generated_title ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
        FROM generated_videos WHERE id IS NOT NULL AND updated_at IS NOT NULL
    ) x WHERE rn = 1
)
SELECT md5(CAST(id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S') ||
           CASE WHEN microsecond(updated_at) % 1000000 = 0 THEN ''
                ELSE rtrim('.' || lpad(CAST(microsecond(updated_at) % 1000000 AS VARCHAR), 6, '0'), '0') END)
           AS version_id,
       *, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
FROM v
