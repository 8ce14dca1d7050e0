-- View-weighted retention and watch time (views > 5), exact half-away rounding.
WITH rsum AS (
    SELECT video_id,
           sum(CASE WHEN views > 5 AND average_view_percentage IS NOT NULL
                    THEN CAST(average_view_percentage * 1000000 AS HUGEINT) * views END) AS pn,
           sum(CASE WHEN views > 5 AND average_view_percentage IS NOT NULL THEN CAST(views AS HUGEINT) END) AS pd,
           sum(CASE WHEN views > 5 AND average_view_duration_seconds IS NOT NULL
                    THEN CAST(average_view_duration_seconds * 1000000 AS HUGEINT) * views END) AS dn,
           sum(CASE WHEN views > 5 AND average_view_duration_seconds IS NOT NULL THEN CAST(views AS HUGEINT) END) AS dd,
           CAST(sum(subscribers_gained) AS BIGINT) AS total_subs_gained,
           bool_or(average_view_percentage > 100) AS ever_looped
    FROM yt_video_retention GROUP BY video_id
),
ret AS (
    SELECT video_id, total_subs_gained, ever_looped,
           CASE WHEN pd <> 0 THEN (20 * pn + 1000000 * pd) // (2000000 * pd) END AS pt,
           CASE WHEN dd <> 0 THEN (20 * dn + 1000000 * dd) // (2000000 * dd) END AS dt
    FROM rsum
)
SELECT video_id, CAST(pt AS DOUBLE) / 10 AS avg_retention_pct, CAST(dt AS DOUBLE) / 10 AS avg_duration_sec,
       total_subs_gained, ever_looped,
       CASE WHEN pt > 750 THEN 'high' WHEN pt > 500 THEN 'mid' WHEN pt IS NOT NULL THEN 'low' END AS retention_tier
FROM ret
