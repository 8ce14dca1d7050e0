-- Clips whose daily average view percentage ever exceeds 100.
SELECT video_id,
       count(DISTINCT CASE WHEN average_view_percentage > 100 THEN snapshot_date END) AS loop_days,
       min(CASE WHEN average_view_percentage > 100 THEN snapshot_date END) AS first_loop_date,
       max(average_view_percentage) AS peak_percentage,
       count(DISTINCT CASE WHEN average_view_percentage IS NOT NULL THEN snapshot_date END) AS days_measured
FROM yt_video_retention
GROUP BY video_id
HAVING count(*) FILTER (WHERE average_view_percentage > 100) > 0
