-- Comments, replies, distinct commenters, flags and likes per clip, platform and day.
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
)
SELECT generated_video_id, platform, CAST(comment_published_at AS DATE) AS comment_date,
       count(*) AS comments, count(*) FILTER (WHERE is_reply) AS replies,
       count(DISTINCT commenter_name) AS commenters,
       count(*) FILTER (WHERE moderation_flagged) AS flagged,
       CAST(coalesce(sum(like_count), 0) AS BIGINT) AS likes
FROM feed WHERE comment_published_at IS NOT NULL
GROUP BY generated_video_id, platform, CAST(comment_published_at AS DATE)
