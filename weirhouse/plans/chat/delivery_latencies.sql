-- The exact latencies that the quantile sketch estimates, sorted per tenant.
SELECT org_id, list(seconds ORDER BY seconds) AS latencies
FROM (
    SELECT org_id, (epoch_us(min(received_at)) - (sent * 1000000)::BIGINT) / 1e6 AS seconds
    FROM live_deliveries
    WHERE sent IS NOT NULL
    GROUP BY org_id, channel_id, ts, sent
)
GROUP BY org_id
