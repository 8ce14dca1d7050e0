-- Mart values outside their accepted lists (NULL passes).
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
pub AS (
    SELECT *, least(youtube_published_at, instagram_published_at, facebook_published_at)
               AS canonical_published_at
    FROM dim WHERE brand_id IS NOT NULL AND publish_status = 'published'
),
plat AS (
    SELECT *, 'youtube' AS platform, youtube_video_id AS platform_video_id,
           youtube_published_at AS platform_published_at FROM pub
    UNION ALL
    SELECT *, 'instagram', instagram_media_id, instagram_published_at FROM pub
    UNION ALL
    SELECT *, 'facebook', facebook_video_id, facebook_published_at FROM pub
),
catalog AS (
    SELECT brand_id, generated_video_id, source_video_id, generated_title, platform,
           platform_video_id, youtube_video_id, instagram_media_id, facebook_video_id,
           platform_published_at, canonical_published_at,
           CAST((platform_published_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE)
               AS platform_publish_date,
           CAST((canonical_published_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE)
               AS canonical_publish_date,
           planned_publish_at, publish_status
    FROM plat
    WHERE platform_video_id IS NOT NULL AND platform_published_at IS NOT NULL
),
pds_raw AS (
    SELECT brand_id, channel_type AS platform, video_id AS platform_video_id,
           coalesce(CAST((effective_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE),
                    snapshot_date) AS metric_date,
           effective_at, snapshot_date,
           CASE WHEN channel_type = 'instagram' THEN coalesce(views, impressions) ELSE views END AS lifetime_views,
           likes AS lifetime_likes, comments AS lifetime_comments, stats_source
    FROM video_snapshots
    WHERE brand_id IS NOT NULL AND video_id IS NOT NULL
      AND channel_type IN ('youtube', 'instagram', 'facebook')
),
pds AS (
    SELECT * EXCLUDE (rn, snapshot_date) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY brand_id, platform, platform_video_id, metric_date
            ORDER BY effective_at DESC NULLS LAST, snapshot_date DESC NULLS FIRST,
                     lifetime_views DESC NULLS LAST, lifetime_likes DESC NULLS LAST,
                     lifetime_comments DESC NULLS LAST, stats_source DESC NULLS LAST) AS rn
        FROM pds_raw
    ) x WHERE rn = 1
),
obs AS (
    SELECT c.brand_id, c.generated_video_id, c.platform, c.platform_publish_date, p.metric_date,
           p.effective_at, p.lifetime_views, p.lifetime_likes, p.lifetime_comments, p.stats_source
    FROM catalog c
    JOIN pds p ON p.brand_id = c.brand_id AND p.platform = c.platform
              AND p.platform_video_id = c.platform_video_id
    WHERE p.metric_date >= c.platform_publish_date
),
prev AS (
    SELECT *,
           last_value(lifetime_views IGNORE NULLS) OVER w AS pv,
           last_value(lifetime_likes IGNORE NULLS) OVER w AS pl,
           last_value(lifetime_comments IGNORE NULLS) OVER w AS pc,
           max(CASE WHEN lifetime_views IS NOT NULL THEN metric_date END) OVER w AS pv_date,
           max(CASE WHEN lifetime_likes IS NOT NULL THEN metric_date END) OVER w AS pl_date,
           max(CASE WHEN lifetime_comments IS NOT NULL THEN metric_date END) OVER w AS pc_date
    FROM obs
    WINDOW w AS (PARTITION BY brand_id, generated_video_id, platform ORDER BY metric_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
observed AS (
    SELECT *,
           CASE WHEN lifetime_views IS NOT NULL THEN greatest(lifetime_views - coalesce(pv, 0), 0) END AS views_gain,
           CASE WHEN lifetime_likes IS NOT NULL THEN greatest(lifetime_likes - coalesce(pl, 0), 0) END AS likes_gain,
           CASE WHEN lifetime_comments IS NOT NULL THEN greatest(lifetime_comments - coalesce(pc, 0), 0) END AS comments_gain,
           CASE WHEN lifetime_views IS NOT NULL OR pv IS NOT NULL
                    THEN CASE WHEN pv IS NOT NULL THEN 'previous_snapshot' ELSE 'zero_at_publication' END
                WHEN lifetime_likes IS NOT NULL OR pl IS NOT NULL
                    THEN CASE WHEN pl IS NOT NULL THEN 'previous_snapshot' ELSE 'zero_at_publication' END
                WHEN lifetime_comments IS NOT NULL OR pc IS NOT NULL
                    THEN CASE WHEN pc IS NOT NULL THEN 'previous_snapshot' ELSE 'zero_at_publication' END
                ELSE 'missing' END AS baseline_kind
    FROM prev
),
bounds AS (
    SELECT brand_id, platform, max(metric_date) AS collection_end_date FROM pds GROUP BY 1, 2
),
links AS (
    SELECT brand_id, instagram_media_id, permalink FROM (
        SELECT *, row_number() OVER (PARTITION BY brand_id, instagram_media_id
                                     ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST) AS rn
        FROM instagram_queue WHERE instagram_media_id IS NOT NULL
    ) q WHERE rn = 1
),
spine AS (
    SELECT c.*, l.permalink AS instagram_permalink, CAST(d.metric_date AS DATE) AS metric_date
    FROM catalog c
    JOIN bounds b ON b.brand_id = c.brand_id AND b.platform = c.platform
    LEFT JOIN links l ON l.brand_id = c.brand_id AND l.instagram_media_id = c.instagram_media_id
    CROSS JOIN LATERAL generate_series(c.platform_publish_date, b.collection_end_date, INTERVAL 1 DAY) AS d(metric_date)
    WHERE c.platform_publish_date <= b.collection_end_date
),
gains AS (
    SELECT s.metric_date, s.brand_id, s.generated_video_id, s.source_video_id, s.generated_title,
           s.platform, s.platform_video_id, s.youtube_video_id, s.instagram_media_id,
           s.facebook_video_id, s.instagram_permalink, s.canonical_publish_date,
           s.platform_publish_date, o.lifetime_views, o.lifetime_likes, o.lifetime_comments,
           o.views_gain, o.likes_gain, o.comments_gain, o.baseline_kind,
           CASE WHEN o.metric_date IS NULL OR o.lifetime_views IS NULL OR o.lifetime_likes IS NULL
                     OR o.lifetime_comments IS NULL THEN 'pending'
                WHEN (o.pv_date IS NOT NULL AND o.pv_date <> s.metric_date - 1)
                     OR (o.pv_date IS NULL AND s.metric_date > s.platform_publish_date + 1)
                     OR (o.pl_date IS NOT NULL AND o.pl_date <> s.metric_date - 1)
                     OR (o.pl_date IS NULL AND s.metric_date > s.platform_publish_date + 1)
                     OR (o.pc_date IS NOT NULL AND o.pc_date <> s.metric_date - 1)
                     OR (o.pc_date IS NULL AND s.metric_date > s.platform_publish_date + 1) THEN 'partial'
                ELSE 'complete' END AS completeness_status,
           o.metric_date IS NOT NULL AS has_snapshot, o.stats_source, o.effective_at
    FROM spine s
    LEFT JOIN observed o ON o.brand_id = s.brand_id AND o.generated_video_id = s.generated_video_id
                        AND o.platform = s.platform AND o.metric_date = s.metric_date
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
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
                THEN TRY_CAST(substr(published_at, 1, 10) || ' ' ||
                              regexp_extract(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)', 1)
                              AS TIMESTAMP) END AS parsed_published_at
    FROM social_comments
),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY platform, comment_id
            ORDER BY updated_at DESC NULLS LAST, parsed_published_at DESC NULLS LAST,
                     parent_id DESC NULLS LAST, thread_id DESC NULLS LAST, video_id DESC NULLS LAST,
                     instagram_media_id DESC NULLS LAST, queue_id DESC NULLS LAST,
                     owner_user_id DESC NULLS LAST, video_title DESC NULLS LAST, author DESC NULLS LAST,
                     text DESC NULLS LAST, status DESC NULLS LAST, comment_url DESC NULLS LAST,
                     published_at DESC NULLS LAST, like_count DESC NULLS LAST,
                     moderation_flagged DESC NULLS LAST, moderation_reason DESC NULLS LAST,
                     moderation_checked_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn
        FROM parsed
    ) x WHERE rn = 1
),
cand1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY rule_platform, rule_key
                                     ORDER BY updated_at DESC NULLS LAST, generated_video_id ASC) AS rn
        FROM (
            SELECT 'youtube' AS rule_platform, youtube_video_id AS rule_key, * FROM dim WHERE youtube_video_id IS NOT NULL
            UNION ALL
            SELECT 'instagram', instagram_media_id, * FROM dim WHERE instagram_media_id IS NOT NULL
            UNION ALL
            SELECT 'facebook', facebook_video_id, * FROM dim WHERE facebook_video_id IS NOT NULL
        ) u
    ) x WHERE rn = 1
),
cand2 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_video_id
                                     ORDER BY updated_at DESC NULLS LAST, generated_video_id ASC) AS rn
        FROM dim WHERE source_video_id IS NOT NULL
    ) x WHERE rn = 1
),
matched AS (
    SELECT c.*,
           CASE WHEN m1.generated_video_id IS NOT NULL THEN 1 WHEN m2.generated_video_id IS NOT NULL THEN 2 END
               AS match_priority,
           m1.generated_video_id AS g1, m2.generated_video_id AS g2,
           m1.brand_id AS b1, m2.brand_id AS b2, m1.source_video_id AS s1, m2.source_video_id AS s2,
           m1.youtube_video_id AS y1, m2.youtube_video_id AS y2,
           m1.instagram_media_id AS i1, m2.instagram_media_id AS i2,
           m1.facebook_video_id AS f1, m2.facebook_video_id AS f2,
           m1.publish_status AS ps1, m2.publish_status AS ps2,
           m1.planned_publish_at AS pp1, m2.planned_publish_at AS pp2,
           m1.published_at AS pa1, m2.published_at AS pa2,
           m1.generated_title AS t1, m2.generated_title AS t2
    FROM cur c
    LEFT JOIN cand1 m1 ON m1.rule_platform = c.platform
        AND m1.rule_key = CASE c.platform WHEN 'youtube' THEN c.video_id
                                          WHEN 'instagram' THEN c.instagram_media_id
                                          WHEN 'facebook' THEN c.video_id END
    LEFT JOIN cand2 m2 ON c.platform IN ('instagram', 'facebook') AND m2.source_video_id = c.video_id
),
feed AS (
    SELECT md5(coalesce(platform, '') || '|' || coalesce(comment_id, '')) AS comment_sk,
           platform, comment_id, parent_id, thread_id, parent_id IS NOT NULL AS is_reply, owner_user_id,
           author AS commenter_name, text AS comment_text, status AS comment_status,
           moderation_flagged, moderation_reason, like_count, comment_url,
           parsed_published_at AS comment_published_at, updated_at AS comment_updated_at,
           moderation_checked_at, video_id AS comment_video_id,
           instagram_media_id AS comment_instagram_media_id, queue_id, video_title AS source_video_title,
           CASE match_priority WHEN 1 THEN g1 WHEN 2 THEN g2 END AS generated_video_id,
           CASE match_priority WHEN 1 THEN b1 WHEN 2 THEN b2 END AS brand_id,
           CASE match_priority WHEN 1 THEN s1 WHEN 2 THEN s2 END AS source_video_id,
           CASE match_priority WHEN 1 THEN y1 WHEN 2 THEN y2 END AS youtube_video_id,
           CASE match_priority WHEN 1 THEN i1 WHEN 2 THEN i2 END AS instagram_media_id,
           CASE match_priority WHEN 1 THEN f1 WHEN 2 THEN f2 END AS facebook_video_id,
           CASE match_priority WHEN 1 THEN ps1 WHEN 2 THEN ps2 END AS publish_status,
           CASE match_priority WHEN 1 THEN pp1 WHEN 2 THEN pp2 END AS planned_publish_at,
           CASE match_priority WHEN 1 THEN pa1 WHEN 2 THEN pa2 END AS video_published_at,
           CASE match_priority WHEN 1 THEN t1 WHEN 2 THEN t2 END AS generated_title,
           match_priority
    FROM matched
),
tcat AS (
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
               row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date DESC NULLS LAST,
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
),
metrics AS (SELECT channel_type FROM video_snapshots),
vals AS (
    SELECT 'youtube_insights_daily' AS mart_name, 'completeness_status' AS column_name, completeness_status AS value
    FROM insights WHERE completeness_status NOT IN ('complete', 'partial', 'pending')
    UNION ALL SELECT 'short_daily_gains', 'completeness_status', completeness_status FROM gains
    WHERE completeness_status NOT IN ('complete', 'partial', 'pending')
    UNION ALL SELECT 'short_daily_gains', 'platform', platform FROM gains
    WHERE platform NOT IN ('youtube', 'instagram', 'facebook')
    UNION ALL SELECT 'video_daily_metrics', 'channel_type', channel_type FROM metrics
    WHERE channel_type NOT IN ('youtube', 'instagram', 'facebook')
    UNION ALL SELECT 'social_comment_feed', 'platform', platform FROM feed
    WHERE platform NOT IN ('youtube', 'instagram', 'facebook')
    UNION ALL SELECT 'video_performance_summary', 'discovery_label', discovery_label FROM summary
    WHERE discovery_label NOT IN ('algorithm_driven', 'demand_driven', 'mixed')
    UNION ALL SELECT 'video_performance_summary', 'retention_tier', retention_tier FROM summary
    WHERE retention_tier NOT IN ('high', 'mid', 'low')
)
SELECT mart_name, column_name, value, count(*) AS row_count FROM vals GROUP BY ALL
