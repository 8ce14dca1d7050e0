-- Subscribers gained by clips versus the channel's reported daily gain.
WITH clips AS (
    SELECT brand_id, snapshot_date, CAST(sum(subscribers_gained) AS BIGINT) AS clip_subscribers_gained
    FROM yt_video_retention WHERE brand_id IS NOT NULL GROUP BY 1, 2
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY channel_id, snapshot_date
                                     ORDER BY effective_at DESC NULLS LAST, subscribers_gained DESC NULLS LAST,
                                              brand_id ASC NULLS LAST) AS rn
        FROM channel_subscribers WHERE channel_type = 'youtube' AND brand_id IS NOT NULL
    ) x WHERE rn = 1
),
chan AS (
    SELECT brand_id, snapshot_date, CAST(sum(subscribers_gained) AS BIGINT) AS channel_subscribers_gained
    FROM latest GROUP BY 1, 2
)
SELECT coalesce(c.brand_id, h.brand_id) AS brand_id, coalesce(c.snapshot_date, h.snapshot_date) AS snapshot_date,
       c.clip_subscribers_gained, h.channel_subscribers_gained,
       h.channel_subscribers_gained - c.clip_subscribers_gained AS difference
FROM clips c FULL JOIN chan h ON c.brand_id = h.brand_id AND c.snapshot_date = h.snapshot_date
