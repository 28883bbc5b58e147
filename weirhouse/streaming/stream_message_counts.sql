SELECT
    org_id, channel_id,
    count(*) AS deliveries, count(DISTINCT ts) AS messages, deliveries - messages AS duplicates
FROM live_deliveries
GROUP BY org_id, channel_id
