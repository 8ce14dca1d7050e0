-- Newest fetch of every comment, all source columns unchanged.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
                THEN TRY_CAST(substr(published_at, 1, 10) || ' ' ||
                              regexp_extract(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)', 1)
                              AS TIMESTAMP) END AS parsed_published_at
    FROM social_comments
)
SELECT * EXCLUDE (rn, parsed_published_at) FROM (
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
