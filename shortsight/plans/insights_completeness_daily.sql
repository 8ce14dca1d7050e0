-- Share of complete, partial and pending clip-days per brand and day.
WITH dim AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT id AS generated_video_id, *,
               row_number() OVER (
                   PARTITION BY id
                   ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                            brand_id ASC NULLS LAST, source_video_id ASC NULLS LAST,
                            publish_status ASC NULLS LAST, primary_publish_platform ASC NULLS LAST,
                            youtube_video_id ASC NULLS LAST, instagram_media_id ASC NULLS LAST,
                            facebook_video_id ASC NULLS LAST, tiktok_video_id ASC NULLS LAST,
                            planned_publish_at ASC NULLS LAST, published_at ASC NULLS LAST,
                            youtube_published_at ASC NULLS LAST, instagram_published_at ASC NULLS LAST,
                            facebook_published_at ASC NULLS LAST, tiktok_published_at ASC NULLS LAST,
                            generated_title ASC NULLS LAST, created_at ASC NULLS LAST,
                            updated_at ASC NULLS LAST) AS rn
        FROM generated_videos WHERE id IS NOT NULL
    ) x WHERE rn = 1
),
r AS (
    SELECT snapshot_date, video_id, max(generated_video_id) AS gid, max(owner_user_id) AS own,
           max(brand_id) AS bid, max(views) AS views, max(average_view_percentage) AS pct,
           max(average_view_duration_seconds) AS dur, max(subscribers_gained) AS subs,
           max(fetched_at) AS f
    FROM yt_video_retention GROUP BY snapshot_date, video_id
),
t AS (
    SELECT snapshot_date, video_id, max(generated_video_id) AS gid, max(owner_user_id) AS own,
           max(brand_id) AS bid,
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
           CAST(sum(views) AS BIGINT) AS source_attributed_views, max(fetched_at) AS f
    FROM yt_traffic_sources GROUP BY snapshot_date, video_id
),
j AS (
    SELECT coalesce(r.snapshot_date, t.snapshot_date) AS metric_date,
           coalesce(r.gid, t.gid) AS generated_video_id, coalesce(r.own, t.own) AS owner_user_id,
           coalesce(r.bid, t.bid) AS brand_id, coalesce(r.video_id, t.video_id) AS youtube_video_id,
           r.views, t.shorts_feed_views, t.search_views, t.subscriber_views, t.notification_views,
           t.channel_page_views, t.external_views, t.other_views, t.source_attributed_views,
           r.subs AS subscribers_gained, r.pct AS average_view_percentage,
           r.dur AS average_view_duration_seconds, greatest(r.f, t.f) AS effective_at
    FROM r FULL JOIN t ON r.snapshot_date = t.snapshot_date AND r.video_id = t.video_id
),
insights AS (
    SELECT j.metric_date, j.generated_video_id, j.owner_user_id, j.brand_id, j.youtube_video_id,
           d.generated_title, j.views, j.shorts_feed_views, j.search_views, j.subscriber_views,
           j.notification_views, j.channel_page_views, j.external_views, j.other_views,
           j.source_attributed_views, j.subscribers_gained, j.average_view_percentage,
           j.average_view_duration_seconds,
           CASE WHEN j.views IS NULL THEN 'pending' WHEN j.source_attributed_views IS NULL THEN 'partial'
                ELSE 'complete' END AS completeness_status,
           j.effective_at
    FROM j LEFT JOIN dim d ON d.generated_video_id = j.generated_video_id AND d.brand_id = j.brand_id
                          AND d.youtube_video_id = j.youtube_video_id
    WHERE j.generated_video_id IS NOT NULL AND j.owner_user_id IS NOT NULL AND j.brand_id IS NOT NULL
)
SELECT brand_id, metric_date, count(*) AS clips,
       count(*) FILTER (WHERE completeness_status = 'complete') AS complete,
       count(*) FILTER (WHERE completeness_status = 'partial') AS partial,
       count(*) FILTER (WHERE completeness_status = 'pending') AS pending,
       CAST(count(*) FILTER (WHERE completeness_status = 'complete') AS DOUBLE) / count(*) AS complete_share
FROM insights GROUP BY brand_id, metric_date
