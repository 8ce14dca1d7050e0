-- Freshness of the five timed sources at 2026-04-01 12:00 UTC: warn after 25 h, error after 48 h.
WITH newest AS (
    SELECT 'video_snapshots' AS source_name, max(effective_at AT TIME ZONE 'UTC') AS max_loaded_at FROM video_snapshots
    UNION ALL SELECT 'channel_subscribers', max(effective_at AT TIME ZONE 'UTC') FROM channel_subscribers
    UNION ALL SELECT 'yt_traffic_sources', max(fetched_at) FROM yt_traffic_sources
    UNION ALL SELECT 'yt_video_retention', max(fetched_at) FROM yt_video_retention
    UNION ALL SELECT 'yt_content_types', max(fetched_at) FROM yt_content_types
),
aged AS (
    SELECT *, CAST(epoch_us(TIMESTAMPTZ '2026-04-01 12:00:00+00') - epoch_us(max_loaded_at) AS DOUBLE) / 3600000000
               AS age_hours
    FROM newest
)
SELECT source_name, max_loaded_at, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 25 THEN 'warn' ELSE 'pass' END
           AS status
FROM aged
