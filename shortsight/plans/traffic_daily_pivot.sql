-- YouTube views per day and video in six named buckets, the rest and a total.
SELECT snapshot_date, video_id,
       max(generated_video_id) AS generated_video_id, max(owner_user_id) AS owner_user_id,
       max(brand_id) AS brand_id,
       CAST(sum(CASE WHEN traffic_source_type = 'SHORTS' THEN views END) AS BIGINT) AS shorts_feed_views,
       CAST(sum(CASE WHEN traffic_source_type = 'YT_SEARCH' THEN views END) AS BIGINT) AS search_views,
       CAST(sum(CASE WHEN traffic_source_type = 'SUBSCRIBER' THEN views END) AS BIGINT) AS subscriber_views,
       CAST(sum(CASE WHEN traffic_source_type = 'NOTIFICATION' THEN views END) AS BIGINT) AS notification_views,
       CAST(sum(CASE WHEN traffic_source_type = 'YT_CHANNEL' THEN views END) AS BIGINT) AS channel_page_views,
       CAST(sum(CASE WHEN traffic_source_type = 'EXT_URL' THEN views END) AS BIGINT) AS external_views,
       CAST(sum(CASE WHEN traffic_source_type IS NOT NULL
                      AND traffic_source_type NOT IN ('SHORTS', 'YT_SEARCH', 'SUBSCRIBER',
                                                      'NOTIFICATION', 'YT_CHANNEL', 'EXT_URL')
                     THEN views END) AS BIGINT) AS other_views,
       CAST(sum(views) AS BIGINT) AS source_attributed_views,
       max(fetched_at) AS fetched_at
FROM yt_traffic_sources
GROUP BY snapshot_date, video_id
