-- Snapshot rows collected more than a day after the day they are dated.
SELECT snapshot_date, effective_at, channel_type, video_id, brand_id, views,
       CAST(CAST(effective_at AS DATE) - snapshot_date AS INTEGER) AS lag_days
FROM video_snapshots
WHERE snapshot_date IS NOT NULL AND effective_at IS NOT NULL
  AND CAST(effective_at AS DATE) - snapshot_date > 1
