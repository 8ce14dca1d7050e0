-- Row count and NULL count of every column of every raw table.
SELECT 'generated_videos' AS table_name, column_name, row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS row_count,
           count(*) - count(id) AS id,
           count(*) - count(brand_id) AS brand_id,
           count(*) - count(source_video_id) AS source_video_id,
           count(*) - count(source_channel_type) AS source_channel_type,
           count(*) - count(clip_filename) AS clip_filename,
           count(*) - count(output_filename) AS output_filename,
           count(*) - count(storage_file_key) AS storage_file_key,
           count(*) - count(generation_status) AS generation_status,
           count(*) - count(publish_status) AS publish_status,
           count(*) - count(youtube_video_id) AS youtube_video_id,
           count(*) - count(instagram_media_id) AS instagram_media_id,
           count(*) - count(facebook_video_id) AS facebook_video_id,
           count(*) - count(tiktok_video_id) AS tiktok_video_id,
           count(*) - count(planned_publish_at) AS planned_publish_at,
           count(*) - count(published_at) AS published_at,
           count(*) - count(plan_run_id) AS plan_run_id,
           count(*) - count(raw_plan_entry_json) AS raw_plan_entry_json,
           count(*) - count(created_at) AS created_at,
           count(*) - count(updated_at) AS updated_at,
           count(*) - count(generated_title) AS generated_title,
           count(*) - count(generated_description) AS generated_description,
           count(*) - count(generated_excerpt) AS generated_excerpt,
           count(*) - count(generated_transcript_full) AS generated_transcript_full,
           count(*) - count(youtube_published_at) AS youtube_published_at,
           count(*) - count(instagram_published_at) AS instagram_published_at,
           count(*) - count(facebook_published_at) AS facebook_published_at,
           count(*) - count(tiktok_published_at) AS tiktok_published_at,
           count(*) - count(primary_publish_platform) AS primary_publish_platform
           FROM generated_videos)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count
)
UNION ALL
SELECT 'video_snapshots' AS table_name, column_name, row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS row_count,
           count(*) - count(snapshot_date) AS snapshot_date,
           count(*) - count(effective_at) AS effective_at,
           count(*) - count(channel_type) AS channel_type,
           count(*) - count(video_id) AS video_id,
           count(*) - count(channel_id) AS channel_id,
           count(*) - count(channel_name) AS channel_name,
           count(*) - count(video_title) AS video_title,
           count(*) - count(impressions) AS impressions,
           count(*) - count(views) AS views,
           count(*) - count(comments) AS comments,
           count(*) - count(likes) AS likes,
           count(*) - count(shares) AS shares,
           count(*) - count(reach) AS reach,
           count(*) - count(saved) AS saved,
           count(*) - count(stats_source) AS stats_source,
           count(*) - count(brand_id) AS brand_id
           FROM video_snapshots)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count
)
UNION ALL
SELECT 'yt_traffic_sources' AS table_name, column_name, row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS row_count,
           count(*) - count(snapshot_date) AS snapshot_date,
           count(*) - count(video_id) AS video_id,
           count(*) - count(generated_video_id) AS generated_video_id,
           count(*) - count(owner_user_id) AS owner_user_id,
           count(*) - count(brand_id) AS brand_id,
           count(*) - count(traffic_source_type) AS traffic_source_type,
           count(*) - count(views) AS views,
           count(*) - count(fetched_at) AS fetched_at
           FROM yt_traffic_sources)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count
)
UNION ALL
SELECT 'yt_video_retention' AS table_name, column_name, row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS row_count,
           count(*) - count(snapshot_date) AS snapshot_date,
           count(*) - count(video_id) AS video_id,
           count(*) - count(generated_video_id) AS generated_video_id,
           count(*) - count(owner_user_id) AS owner_user_id,
           count(*) - count(brand_id) AS brand_id,
           count(*) - count(views) AS views,
           count(*) - count(average_view_duration_seconds) AS average_view_duration_seconds,
           count(*) - count(average_view_percentage) AS average_view_percentage,
           count(*) - count(subscribers_gained) AS subscribers_gained,
           count(*) - count(fetched_at) AS fetched_at
           FROM yt_video_retention)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count
)
UNION ALL
SELECT 'channel_subscribers' AS table_name, column_name, row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS row_count,
           count(*) - count(snapshot_date) AS snapshot_date,
           count(*) - count(effective_at) AS effective_at,
           count(*) - count(channel_type) AS channel_type,
           count(*) - count(channel_id) AS channel_id,
           count(*) - count(channel_name) AS channel_name,
           count(*) - count(subscriber_count) AS subscriber_count,
           count(*) - count(stats_source) AS stats_source,
           count(*) - count(subscriber_count_exact) AS subscriber_count_exact,
           count(*) - count(subscribers_gained) AS subscribers_gained,
           count(*) - count(subscribers_lost) AS subscribers_lost,
           count(*) - count(subscribers_net) AS subscribers_net,
           count(*) - count(subscriber_count_api_rounded) AS subscriber_count_api_rounded,
           count(*) - count(brand_id) AS brand_id
           FROM channel_subscribers)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count
)
UNION ALL
SELECT 'yt_content_types' AS table_name, column_name, row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS row_count,
           count(*) - count(brand_id) AS brand_id,
           count(*) - count(owner_user_id) AS owner_user_id,
           count(*) - count(channel_id) AS channel_id,
           count(*) - count(metric_date) AS metric_date,
           count(*) - count(creator_content_type) AS creator_content_type,
           count(*) - count(views) AS views,
           count(*) - count(fetched_at) AS fetched_at
           FROM yt_content_types)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count
)
UNION ALL
SELECT 'instagram_queue' AS table_name, column_name, row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS row_count,
           count(*) - count(id) AS id,
           count(*) - count(brand_id) AS brand_id,
           count(*) - count(instagram_media_id) AS instagram_media_id,
           count(*) - count(permalink) AS permalink,
           count(*) - count(updated_at) AS updated_at
           FROM instagram_queue)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count
)
UNION ALL
SELECT 'social_comments' AS table_name, column_name, row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS row_count,
           count(*) - count(platform) AS platform,
           count(*) - count(comment_id) AS comment_id,
           count(*) - count(parent_id) AS parent_id,
           count(*) - count(thread_id) AS thread_id,
           count(*) - count(video_id) AS video_id,
           count(*) - count(instagram_media_id) AS instagram_media_id,
           count(*) - count(queue_id) AS queue_id,
           count(*) - count(owner_user_id) AS owner_user_id,
           count(*) - count(video_title) AS video_title,
           count(*) - count(author) AS author,
           count(*) - count(text) AS text,
           count(*) - count(status) AS status,
           count(*) - count(comment_url) AS comment_url,
           count(*) - count(published_at) AS published_at,
           count(*) - count(like_count) AS like_count,
           count(*) - count(moderation_flagged) AS moderation_flagged,
           count(*) - count(moderation_reason) AS moderation_reason,
           count(*) - count(moderation_checked_at) AS moderation_checked_at,
           count(*) - count(updated_at) AS updated_at
           FROM social_comments)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count
)
