-- One retention row per day and video by column-wise maxima, with a loop flag.
SELECT snapshot_date, video_id, max(generated_video_id) AS generated_video_id,
       max(owner_user_id) AS owner_user_id, max(brand_id) AS brand_id, max(views) AS views,
       max(average_view_percentage) AS average_view_percentage,
       max(average_view_duration_seconds) AS average_view_duration_seconds,
       max(subscribers_gained) AS subscribers_gained, max(fetched_at) AS fetched_at,
       max(average_view_percentage) > 100 AS is_loop_video
FROM yt_video_retention
GROUP BY snapshot_date, video_id
