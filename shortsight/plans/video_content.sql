-- Long text of the current version of each clip, copied unchanged.
SELECT generated_video_id, generated_title, generated_description, generated_excerpt,
       generated_transcript_full, created_at, updated_at
FROM (
    SELECT id AS generated_video_id, *,
           row_number() OVER (
               PARTITION BY id
               ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                        generated_title ASC NULLS LAST, generated_description ASC NULLS LAST,
                        generated_excerpt ASC NULLS LAST, generated_transcript_full ASC NULLS LAST,
                        created_at ASC NULLS LAST, updated_at ASC NULLS LAST) AS rn
    FROM generated_videos
    WHERE id IS NOT NULL
) ranked
WHERE rn = 1
