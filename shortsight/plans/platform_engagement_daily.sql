-- Pooled engagement rate per brand, platform and day.
WITH m AS (
    SELECT brand_id, channel_type, snapshot_date,
           CASE WHEN channel_type = 'instagram' THEN coalesce(views, impressions) ELSE views END AS exposure,
           likes + comments + shares + saved AS engagement
    FROM video_snapshots
)
SELECT brand_id, channel_type, snapshot_date, count(*) AS row_count,
       CAST(sum(engagement) AS BIGINT) AS engagement, CAST(sum(exposure) AS BIGINT) AS exposure,
       CASE WHEN sum(exposure) <> 0 THEN CAST(sum(engagement) AS DOUBLE) / CAST(sum(exposure) AS DOUBLE) END AS pooled_rate
FROM m WHERE engagement IS NOT NULL AND exposure IS NOT NULL
GROUP BY brand_id, channel_type, snapshot_date
