WITH joined AS (
  SELECT coalesce(r.brand_id, t.brand_id) AS brand_id, t.video_id, t.views AS w,
         r.average_view_percentage AS pct, r.average_view_duration_seconds AS sec,
         CASE WHEN traffic_source_type IN ('SHORTS', 'NOTIFICATION', 'YT_OTHER_PAGE', 'RELATED_VIDEO') THEN 'feed_algorithm'
              WHEN traffic_source_type = 'YT_SEARCH' THEN 'organic_search'
              WHEN traffic_source_type = 'EXT_URL' THEN 'organic_external'
              WHEN traffic_source_type = 'YT_CHANNEL' THEN 'organic_channel'
              WHEN traffic_source_type = 'SUBSCRIBER' THEN 'subscriber' ELSE 'other' END AS source_category
  FROM yt_traffic_sources t JOIN yt_video_retention r USING (snapshot_date, video_id) WHERE r.views > 5),
sums AS (
  SELECT brand_id, source_category, count(DISTINCT video_id) AS clips, coalesce(sum(w), 0)::BIGINT AS source_views,
         sum((pct * 1000000)::HUGEINT * w) AS pn, sum(w) FILTER (pct IS NOT NULL) AS pd,
         sum((sec * 1000000)::HUGEINT * w) AS sn, sum(w) FILTER (sec IS NOT NULL) AS sd
  FROM joined GROUP BY ALL)
SELECT brand_id, source_category, clips, source_views,
       CASE WHEN pd > 0 THEN ((20 * pn + 1000000 * pd) // (2000000 * pd))::DOUBLE / 10 END AS avg_retention_pct,
       CASE WHEN sd > 0 THEN ((20 * sn + 1000000 * sd) // (2000000 * sd))::DOUBLE / 10 END AS avg_duration_sec
FROM sums
