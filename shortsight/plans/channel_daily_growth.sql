-- Subscriber level and change per platform channel, newest day first.
WITH s AS (
    SELECT *, coalesce(subscriber_count_exact, subscriber_count, subscriber_count_api_rounded) AS lvl
    FROM channel_subscribers
),
g AS (
    SELECT *, lag(lvl) OVER (
        PARTITION BY channel_type, channel_id
        ORDER BY snapshot_date ASC NULLS LAST, effective_at ASC NULLS LAST, lvl ASC NULLS LAST,
                 subscribers_net ASC NULLS LAST, subscribers_gained ASC NULLS LAST,
                 subscribers_lost ASC NULLS LAST, stats_source ASC NULLS LAST,
                 channel_name ASC NULLS LAST, brand_id ASC NULLS LAST) AS prev_lvl
    FROM s
)
SELECT snapshot_date, channel_type, channel_id, channel_name, brand_id, stats_source,
       lvl AS subscriber_count, subscribers_gained, subscribers_lost, subscribers_net,
       prev_lvl AS prev_subscriber_count,
       coalesce(subscribers_net, lvl - prev_lvl) AS daily_subscriber_delta
FROM g
ORDER BY snapshot_date DESC NULLS FIRST, channel_type ASC NULLS LAST, channel_name ASC NULLS LAST
