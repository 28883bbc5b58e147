SELECT
    org_id,
    date_trunc('hour', sent_at) AS hour_start,
    count(*) AS messages,
    sum(copies)::BIGINT AS deliveries,
    count(*) FILTER (arrived_at > sent_at + INTERVAL 300 SECOND) AS late_messages
FROM (
    SELECT
        org_id, channel_id, ts,
        make_timestamp((sent * 1000000)::BIGINT) AS sent_at,
        min(received_at) AS arrived_at,
        count(*) AS copies
    FROM live_deliveries
    WHERE sent IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
