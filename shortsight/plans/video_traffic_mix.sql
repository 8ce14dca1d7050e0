-- Lifetime traffic per video by category, exact rounded shares and a discovery label.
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
)
SELECT video_id, traffic_total, algorithm_views, search_views, external_views, channel_views,
       subscriber_views, other_views,
       CASE WHEN traffic_total <> 0 THEN CAST((2000 * CAST(algorithm_views AS HUGEINT) + traffic_total) // (2 * CAST(traffic_total AS HUGEINT)) AS DOUBLE) / 10 END AS algorithm_pct,
       CASE WHEN traffic_total <> 0 THEN CAST((2000 * CAST(search_views AS HUGEINT) + traffic_total) // (2 * CAST(traffic_total AS HUGEINT)) AS DOUBLE) / 10 END AS search_pct,
       CASE WHEN traffic_total <> 0 THEN CAST((2000 * CAST(subscriber_views AS HUGEINT) + traffic_total) // (2 * CAST(traffic_total AS HUGEINT)) AS DOUBLE) / 10 END AS subscriber_pct,
       CASE WHEN traffic_total <> 0 AND 10 * algorithm_views > 7 * traffic_total THEN 'algorithm_driven'
            WHEN traffic_total <> 0 AND 10 * (search_views + external_views) > 3 * traffic_total THEN 'demand_driven'
            ELSE 'mixed' END AS discovery_label
FROM mix
