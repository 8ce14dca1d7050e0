-- Current permalink per brand and Instagram media id.
SELECT brand_id, instagram_media_id, permalink, id AS queue_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY brand_id, instagram_media_id
                                 ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM instagram_queue
    WHERE instagram_media_id IS NOT NULL
) q
WHERE rn = 1
