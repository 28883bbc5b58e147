-- The deliveries of each message, and those that a memory of one hour may pass on again.
SELECT
    organisation_id, channel_id, message_id,
    count(*) AS deliveries,
    count(*) FILTER (received_at >= first_at + INTERVAL 1 HOUR) AS late_deliveries
FROM (
    SELECT *, min(received_at) OVER (PARTITION BY org_id, channel_id, ts) AS first_at
    FROM live_deliveries
)
GROUP BY ALL
