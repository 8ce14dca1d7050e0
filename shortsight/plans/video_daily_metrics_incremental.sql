-- After a first load up to 2026-02-15 and a reload from the stored latest day, the table
-- holds the full build's rows dated up to the cutoff or from the mark on.
WITH m AS (
    SELECT snapshot_date, brand_id, channel_type, video_id, impressions,
           CASE WHEN channel_type = 'instagram' THEN coalesce(views, impressions) ELSE views END AS views,
           comments, likes, shares, reach, saved, stats_source
    FROM video_snapshots
),
mark AS (SELECT max(snapshot_date) AS d FROM video_snapshots WHERE snapshot_date <= DATE '2026-02-15')
SELECT snapshot_date, brand_id, channel_type, video_id, impressions, views, comments, likes,
       shares, reach, saved, stats_source, views AS primary_exposure,
       likes + comments + shares + saved AS engagement_count,
       CASE WHEN views <> 0 THEN CAST(likes + comments + shares + saved AS DOUBLE) / CAST(views AS DOUBLE) END
           AS engagement_rate
FROM m
WHERE snapshot_date <= DATE '2026-02-15' OR snapshot_date >= (SELECT d FROM mark)
