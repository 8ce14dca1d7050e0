-- Current version of every clip: newest updated_at, then created_at (NULLs last);
-- remaining ties take the smallest values of the output columns.
SELECT generated_video_id, brand_id, source_video_id, publish_status, primary_publish_platform,
       youtube_video_id, instagram_media_id, facebook_video_id, tiktok_video_id,
       planned_publish_at, published_at, youtube_published_at, instagram_published_at,
       facebook_published_at, tiktok_published_at, generated_title, created_at, updated_at
FROM (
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
    FROM generated_videos
    WHERE id IS NOT NULL
) ranked
WHERE rn = 1
