-- Weekly shorts, on-demand and live views per brand and their shares of the three.
WITH mart AS (
WITH k AS (
    SELECT *, upper(creator_content_type) AS ctype,
           row_number() OVER (
               PARTITION BY brand_id, metric_date, upper(creator_content_type)
               ORDER BY fetched_at DESC NULLS FIRST, channel_id DESC NULLS FIRST,
                        views DESC NULLS LAST, owner_user_id DESC NULLS LAST) AS rn
    FROM yt_content_types
)
SELECT brand_id, max(owner_user_id) AS owner_user_id, max(channel_id) AS channel_id, metric_date,
       CAST(coalesce(sum(CASE WHEN ctype = 'SHORTS' THEN views END), 0) AS BIGINT) AS shorts_views,
       CAST(coalesce(sum(CASE WHEN ctype = 'VIDEO_ON_DEMAND' THEN views END), 0) AS BIGINT) AS vod_views,
       CAST(coalesce(sum(CASE WHEN ctype = 'LIVE_STREAM' THEN views END), 0) AS BIGINT) AS live_views,
       max(fetched_at) AS effective_at
FROM k
WHERE rn = 1
GROUP BY brand_id, metric_date
),
w AS (
    SELECT brand_id, CAST(date_trunc('week', metric_date) AS DATE) AS week_start, count(*) AS days,
           CAST(sum(shorts_views) AS BIGINT) AS shorts_views, CAST(sum(vod_views) AS BIGINT) AS vod_views,
           CAST(sum(live_views) AS BIGINT) AS live_views
    FROM mart GROUP BY 1, 2
)
SELECT *,
       CASE WHEN shorts_views + vod_views + live_views <> 0
            THEN CAST(shorts_views AS DOUBLE) / (shorts_views + vod_views + live_views) END AS shorts_share,
       CASE WHEN shorts_views + vod_views + live_views <> 0
            THEN CAST(vod_views AS DOUBLE) / (shorts_views + vod_views + live_views) END AS vod_share,
       CASE WHEN shorts_views + vod_views + live_views <> 0
            THEN CAST(live_views AS DOUBLE) / (shorts_views + vod_views + live_views) END AS live_share
FROM w
