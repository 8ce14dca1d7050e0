-- Clips, loops, latest views and mean retention per brand, discovery label and tier.
WITH tcat AS (
    SELECT video_id, views,
           CASE WHEN traffic_source_type IN ('SHORTS', 'NOTIFICATION', 'YT_OTHER_PAGE', 'RELATED_VIDEO') THEN 'alg'
                WHEN traffic_source_type = 'YT_SEARCH' THEN 'search'
                WHEN traffic_source_type = 'EXT_URL' THEN 'ext'
                WHEN traffic_source_type = 'YT_CHANNEL' THEN 'chan'
                WHEN traffic_source_type = 'SUBSCRIBER' THEN 'sub'
                ELSE 'other' END AS cat
    FROM yt_traffic_sources
),
mix AS (
    SELECT video_id, CAST(sum(views) AS BIGINT) AS traffic_total,
           CAST(coalesce(sum(CASE WHEN cat = 'alg' THEN views END), 0) AS BIGINT) AS algorithm_views,
           CAST(coalesce(sum(CASE WHEN cat = 'search' THEN views END), 0) AS BIGINT) AS search_views,
           CAST(coalesce(sum(CASE WHEN cat = 'ext' THEN views END), 0) AS BIGINT) AS external_views,
           CAST(coalesce(sum(CASE WHEN cat = 'chan' THEN views END), 0) AS BIGINT) AS channel_views,
           CAST(coalesce(sum(CASE WHEN cat = 'sub' THEN views END), 0) AS BIGINT) AS subscriber_views,
           CAST(coalesce(sum(CASE WHEN cat = 'other' THEN views END), 0) AS BIGINT) AS other_views
    FROM tcat GROUP BY video_id
),
rsum AS (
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
),
latest AS (
    SELECT video_id, views AS total_views, cnt AS days_with_data FROM (
        SELECT video_id, views, count(*) OVER (PARTITION BY video_id) AS cnt,
               row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date DESC NULLS FIRST,
                                                             views DESC NULLS LAST) AS rn
        FROM video_snapshots WHERE channel_type = 'youtube'
    ) x WHERE rn = 1
),
clips AS (
    SELECT youtube_video_id, generated_title,
           coalesce(youtube_published_at, planned_publish_at) AS effective_publish_at, brand_id,
           CAST(round(CASE WHEN json_valid(raw_plan_entry_json) THEN
                    TRY_CAST(json_extract_string(raw_plan_entry_json, '$.end') AS DECIMAL(30, 9))
                    - TRY_CAST(json_extract_string(raw_plan_entry_json, '$.start') AS DECIMAL(30, 9)) END, 1)
                AS DOUBLE) AS video_duration_sec
    FROM generated_videos
    WHERE youtube_video_id IS NOT NULL AND publish_status = 'published'
),
summary AS (
    SELECT c.youtube_video_id, c.generated_title, c.effective_publish_at, c.brand_id, c.video_duration_sec,
           CAST(coalesce(l.total_views, 0) AS BIGINT) AS total_views,
           coalesce(m.algorithm_views, 0) AS algorithm_views, coalesce(m.search_views, 0) AS search_views,
           coalesce(m.external_views, 0) AS external_views, coalesce(m.channel_views, 0) AS channel_views,
           coalesce(m.subscriber_views, 0) AS subscriber_views, coalesce(m.other_views, 0) AS other_views,
           CASE WHEN m.traffic_total <> 0 THEN CAST((2000 * CAST(m.algorithm_views AS HUGEINT) + m.traffic_total) // (2 * CAST(m.traffic_total AS HUGEINT)) AS DOUBLE) / 10 END AS algorithm_pct,
           CASE WHEN m.traffic_total <> 0 THEN CAST((2000 * CAST(m.search_views AS HUGEINT) + m.traffic_total) // (2 * CAST(m.traffic_total AS HUGEINT)) AS DOUBLE) / 10 END AS search_pct,
           CASE WHEN m.traffic_total <> 0 THEN CAST((2000 * CAST(m.subscriber_views AS HUGEINT) + m.traffic_total) // (2 * CAST(m.traffic_total AS HUGEINT)) AS DOUBLE) / 10 END AS subscriber_pct,
           CASE WHEN m.traffic_total <> 0 AND 10 * m.algorithm_views > 7 * m.traffic_total THEN 'algorithm_driven'
                WHEN m.traffic_total <> 0 AND 10 * (m.search_views + m.external_views) > 3 * m.traffic_total THEN 'demand_driven'
                ELSE 'mixed' END AS discovery_label,
           CAST(r.pt AS DOUBLE) / 10 AS avg_retention_pct, CAST(r.dt AS DOUBLE) / 10 AS avg_duration_sec,
           r.total_subs_gained, coalesce(r.ever_looped, false) AS ever_looped,
           CAST(coalesce(l.days_with_data, 0) AS BIGINT) AS days_with_data,
           CASE WHEN r.pt > 750 THEN 'high' WHEN r.pt > 500 THEN 'mid' WHEN r.pt IS NOT NULL THEN 'low' END AS retention_tier
    FROM clips c
    LEFT JOIN latest l ON l.video_id = c.youtube_video_id
    LEFT JOIN mix m ON m.video_id = c.youtube_video_id
    LEFT JOIN ret r ON r.video_id = c.youtube_video_id
)
SELECT brand_id, discovery_label, retention_tier, count(*) AS clips,
       count(*) FILTER (WHERE ever_looped) AS looped, CAST(sum(total_views) AS BIGINT) AS total_views,
       avg(avg_retention_pct) AS mean_retention_pct
FROM summary GROUP BY brand_id, discovery_label, retention_tier
