-- Opening and closing subscriber level and net change per channel and Monday week.
WITH s AS (
    SELECT *, coalesce(subscriber_count_exact, subscriber_count, subscriber_count_api_rounded) AS lvl,
           CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start
    FROM channel_subscribers
),
k AS (SELECT * FROM s WHERE lvl IS NOT NULL),
b AS (
    SELECT channel_type, channel_id, week_start, min(snapshot_date) AS d0, max(snapshot_date) AS d1,
           count(DISTINCT snapshot_date) AS days, max(brand_id) AS brand_id
    FROM k GROUP BY 1, 2, 3
)
SELECT channel_type, channel_id, week_start, brand_id, opening_level, closing_level,
       closing_level - opening_level AS net_change, days
FROM (
SELECT b.channel_type, b.channel_id, b.week_start, b.brand_id,
       (SELECT max(lvl) FROM k WHERE k.channel_type = b.channel_type AND k.channel_id = b.channel_id
                                 AND k.snapshot_date = b.d0) AS opening_level,
       (SELECT max(lvl) FROM k WHERE k.channel_type = b.channel_type AND k.channel_id = b.channel_id
                                 AND k.snapshot_date = b.d1) AS closing_level,
       b.days
FROM b
) x
