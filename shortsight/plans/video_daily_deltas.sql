-- Signed change against the previous row of the same brand, platform and video.
WITH m AS (
    SELECT snapshot_date, brand_id, channel_type, video_id, impressions, stats_source,
           CASE WHEN channel_type = 'instagram' THEN coalesce(views, impressions) ELSE views END AS views,
           likes, comments, shares, reach, saved
    FROM video_snapshots
),
o AS (
    SELECT *,
           row_number() OVER w AS pos,
           lag(views) OVER w AS p_views, lag(likes) OVER w AS p_likes,
           lag(comments) OVER w AS p_comments, lag(shares) OVER w AS p_shares,
           lag(reach) OVER w AS p_reach, lag(saved) OVER w AS p_saved
    FROM m
    WINDOW w AS (PARTITION BY brand_id, channel_type, video_id
                 ORDER BY snapshot_date ASC NULLS LAST, views ASC NULLS LAST, likes ASC NULLS LAST,
                          comments ASC NULLS LAST, shares ASC NULLS LAST, reach ASC NULLS LAST,
                          saved ASC NULLS LAST, impressions ASC NULLS LAST, stats_source ASC NULLS LAST)
)
SELECT snapshot_date, brand_id, channel_type, video_id,
       CASE WHEN pos = 1 THEN views ELSE views - p_views END AS views,
       CASE WHEN pos = 1 THEN likes ELSE likes - p_likes END AS likes,
       CASE WHEN pos = 1 THEN comments ELSE comments - p_comments END AS comments,
       CASE WHEN pos = 1 THEN shares ELSE shares - p_shares END AS shares,
       CASE WHEN pos = 1 THEN reach ELSE reach - p_reach END AS reach,
       CASE WHEN pos = 1 THEN saved ELSE saved - p_saved END AS saved
FROM o
