-- Plan-entry end minus start, rounded half away from zero to 0.1, per current clip.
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
)
SELECT generated_video_id,
       CAST(round(CASE WHEN json_valid(raw_plan_entry_json) THEN
                TRY_CAST(json_extract_string(raw_plan_entry_json, '$.end') AS DECIMAL(30, 9))
                - TRY_CAST(json_extract_string(raw_plan_entry_json, '$.start') AS DECIMAL(30, 9)) END, 1)
            AS DOUBLE) AS video_duration_sec
FROM dim
