-- Gains and completeness counts per brand, platform and Pacific day.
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
)
SELECT brand_id, platform, metric_date,
       CAST(coalesce(sum(views_gain), 0) AS BIGINT) AS views_gained,
       CAST(coalesce(sum(likes_gain), 0) AS BIGINT) AS likes_gained,
       CAST(coalesce(sum(comments_gain), 0) AS BIGINT) AS comments_gained,
       count(*) AS publications, count(*) FILTER (WHERE has_snapshot) AS with_snapshot,
       count(*) FILTER (WHERE completeness_status = 'complete') AS complete_rows,
       count(*) FILTER (WHERE completeness_status = 'partial') AS partial_rows,
       count(*) FILTER (WHERE completeness_status = 'pending') AS pending_rows
FROM gains GROUP BY brand_id, platform, metric_date
