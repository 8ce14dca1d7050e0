-- Newest fetch per day, video and traffic source (NULL fetch time last).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_date, video_id, traffic_source_type
        ORDER BY fetched_at DESC NULLS LAST, generated_video_id DESC NULLS LAST,
                 owner_user_id DESC NULLS LAST, brand_id DESC NULLS LAST, views DESC NULLS LAST) AS rn
    FROM yt_traffic_sources
) x WHERE rn = 1
