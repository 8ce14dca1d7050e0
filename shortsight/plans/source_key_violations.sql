-- Per raw table: incomplete and repeated grain keys, and exact repeated rows.
SELECT 'generated_videos' AS table_name,
       (SELECT count(*) FROM generated_videos) AS total_rows,
       (SELECT count(*) FROM generated_videos WHERE id IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM generated_videos WHERE id IS NOT NULL
            GROUP BY id HAVING count(*) > 1)) AS repeated_key_rows,
       (SELECT count(*) FROM (SELECT 1 FROM generated_videos WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
           AS repeated_keys,
       (SELECT count(*) FROM generated_videos) - (SELECT count(*) FROM (SELECT DISTINCT * FROM generated_videos)) AS exact_repeat_rows
UNION ALL
SELECT 'video_snapshots' AS table_name,
       (SELECT count(*) FROM video_snapshots) AS total_rows,
       (SELECT count(*) FROM video_snapshots WHERE snapshot_date IS NULL OR channel_type IS NULL OR video_id IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM video_snapshots WHERE snapshot_date IS NOT NULL AND channel_type IS NOT NULL AND video_id IS NOT NULL
            GROUP BY snapshot_date, channel_type, video_id HAVING count(*) > 1)) AS repeated_key_rows,
       (SELECT count(*) FROM (SELECT 1 FROM video_snapshots WHERE snapshot_date IS NOT NULL AND channel_type IS NOT NULL AND video_id IS NOT NULL GROUP BY snapshot_date, channel_type, video_id HAVING count(*) > 1))
           AS repeated_keys,
       (SELECT count(*) FROM video_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM video_snapshots)) AS exact_repeat_rows
UNION ALL
SELECT 'yt_traffic_sources' AS table_name,
       (SELECT count(*) FROM yt_traffic_sources) AS total_rows,
       (SELECT count(*) FROM yt_traffic_sources WHERE snapshot_date IS NULL OR video_id IS NULL OR traffic_source_type IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM yt_traffic_sources WHERE snapshot_date IS NOT NULL AND video_id IS NOT NULL AND traffic_source_type IS NOT NULL
            GROUP BY snapshot_date, video_id, traffic_source_type HAVING count(*) > 1)) AS repeated_key_rows,
       (SELECT count(*) FROM (SELECT 1 FROM yt_traffic_sources WHERE snapshot_date IS NOT NULL AND video_id IS NOT NULL AND traffic_source_type IS NOT NULL GROUP BY snapshot_date, video_id, traffic_source_type HAVING count(*) > 1))
           AS repeated_keys,
       (SELECT count(*) FROM yt_traffic_sources) - (SELECT count(*) FROM (SELECT DISTINCT * FROM yt_traffic_sources)) AS exact_repeat_rows
UNION ALL
SELECT 'yt_video_retention' AS table_name,
       (SELECT count(*) FROM yt_video_retention) AS total_rows,
       (SELECT count(*) FROM yt_video_retention WHERE snapshot_date IS NULL OR video_id IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM yt_video_retention WHERE snapshot_date IS NOT NULL AND video_id IS NOT NULL
            GROUP BY snapshot_date, video_id HAVING count(*) > 1)) AS repeated_key_rows,
       (SELECT count(*) FROM (SELECT 1 FROM yt_video_retention WHERE snapshot_date IS NOT NULL AND video_id IS NOT NULL GROUP BY snapshot_date, video_id HAVING count(*) > 1))
           AS repeated_keys,
       (SELECT count(*) FROM yt_video_retention) - (SELECT count(*) FROM (SELECT DISTINCT * FROM yt_video_retention)) AS exact_repeat_rows
UNION ALL
SELECT 'channel_subscribers' AS table_name,
       (SELECT count(*) FROM channel_subscribers) AS total_rows,
       (SELECT count(*) FROM channel_subscribers WHERE snapshot_date IS NULL OR channel_type IS NULL OR channel_id IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM channel_subscribers WHERE snapshot_date IS NOT NULL AND channel_type IS NOT NULL AND channel_id IS NOT NULL
            GROUP BY snapshot_date, channel_type, channel_id HAVING count(*) > 1)) AS repeated_key_rows,
       (SELECT count(*) FROM (SELECT 1 FROM channel_subscribers WHERE snapshot_date IS NOT NULL AND channel_type IS NOT NULL AND channel_id IS NOT NULL GROUP BY snapshot_date, channel_type, channel_id HAVING count(*) > 1))
           AS repeated_keys,
       (SELECT count(*) FROM channel_subscribers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM channel_subscribers)) AS exact_repeat_rows
UNION ALL
SELECT 'yt_content_types' AS table_name,
       (SELECT count(*) FROM yt_content_types) AS total_rows,
       (SELECT count(*) FROM yt_content_types WHERE metric_date IS NULL OR channel_id IS NULL OR creator_content_type IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM yt_content_types WHERE metric_date IS NOT NULL AND channel_id IS NOT NULL AND creator_content_type IS NOT NULL
            GROUP BY metric_date, channel_id, creator_content_type HAVING count(*) > 1)) AS repeated_key_rows,
       (SELECT count(*) FROM (SELECT 1 FROM yt_content_types WHERE metric_date IS NOT NULL AND channel_id IS NOT NULL AND creator_content_type IS NOT NULL GROUP BY metric_date, channel_id, creator_content_type HAVING count(*) > 1))
           AS repeated_keys,
       (SELECT count(*) FROM yt_content_types) - (SELECT count(*) FROM (SELECT DISTINCT * FROM yt_content_types)) AS exact_repeat_rows
UNION ALL
SELECT 'instagram_queue' AS table_name,
       (SELECT count(*) FROM instagram_queue) AS total_rows,
       (SELECT count(*) FROM instagram_queue WHERE id IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM instagram_queue WHERE id IS NOT NULL
            GROUP BY id HAVING count(*) > 1)) AS repeated_key_rows,
       (SELECT count(*) FROM (SELECT 1 FROM instagram_queue WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
           AS repeated_keys,
       (SELECT count(*) FROM instagram_queue) - (SELECT count(*) FROM (SELECT DISTINCT * FROM instagram_queue)) AS exact_repeat_rows
UNION ALL
SELECT 'social_comments' AS table_name,
       (SELECT count(*) FROM social_comments) AS total_rows,
       (SELECT count(*) FROM social_comments WHERE platform IS NULL OR comment_id IS NULL) AS null_key_rows,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM social_comments WHERE platform IS NOT NULL AND comment_id IS NOT NULL
            GROUP BY platform, comment_id HAVING count(*) > 1)) AS repeated_key_rows,
       (SELECT count(*) FROM (SELECT 1 FROM social_comments WHERE platform IS NOT NULL AND comment_id IS NOT NULL GROUP BY platform, comment_id HAVING count(*) > 1))
           AS repeated_keys,
       (SELECT count(*) FROM social_comments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM social_comments)) AS exact_repeat_rows
