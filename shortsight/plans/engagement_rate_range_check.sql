-- Daily metric rows whose engagement rate lies outside zero to one.
WITH metrics AS (
WITH m AS (
    SELECT snapshot_date, brand_id, channel_type, video_id, impressions,
           CASE WHEN channel_type = 'instagram' THEN coalesce(views, impressions) ELSE views END AS views,
           comments, likes, shares, reach, saved, stats_source
    FROM video_snapshots
)
SELECT snapshot_date, brand_id, channel_type, video_id, impressions, views, comments, likes,
       shares, reach, saved, stats_source,
       views AS primary_exposure,
       likes + comments + shares + saved AS engagement_count,
       CASE WHEN views <> 0 THEN CAST(likes + comments + shares + saved AS DOUBLE) / CAST(views AS DOUBLE) END
           AS engagement_rate
FROM m
)
SELECT snapshot_date, brand_id, channel_type, video_id, engagement_count, primary_exposure, engagement_rate
FROM metrics WHERE engagement_rate IS NOT NULL AND (engagement_rate < 0 OR engagement_rate > 1)
