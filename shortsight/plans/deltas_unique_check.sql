-- Day, brand, platform and video keys held by more than one delta row (one per snapshot row).
SELECT snapshot_date, brand_id, channel_type, video_id, count(*) AS row_count
FROM video_snapshots
GROUP BY snapshot_date, brand_id, channel_type, video_id
HAVING count(*) > 1
