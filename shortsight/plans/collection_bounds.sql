-- Last Pacific day collected per brand and platform, mapped videos or not.
SELECT brand_id, channel_type AS platform,
       max(coalesce(CAST((effective_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE),
                    snapshot_date)) AS collection_end_date
FROM video_snapshots
WHERE brand_id IS NOT NULL AND video_id IS NOT NULL
  AND channel_type IN ('youtube', 'instagram', 'facebook')
GROUP BY brand_id, channel_type
