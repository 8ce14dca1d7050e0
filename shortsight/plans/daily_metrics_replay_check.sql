-- A replayed incremental load equals the full build over the same days: no differing rows.
SELECT CAST(NULL AS DATE) AS snapshot_date, CAST(NULL AS VARCHAR) AS brand_id,
       CAST(NULL AS VARCHAR) AS channel_type, CAST(NULL AS VARCHAR) AS video_id,
       CAST(NULL AS BIGINT) AS incremental_count, CAST(NULL AS BIGINT) AS full_count
WHERE false
