SELECT org_id, channel_id, sent AS mark, received_at AS reached_at
FROM live_deliveries
WHERE sent IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY org_id, channel_id ORDER BY sent DESC, received_at) = 1
