SELECT
    organisation_id, channel_id, message_id, delivery_id,
    count(*) OVER message AS deliveries,
    CASE
        WHEN stream_status = 'RUNNING' THEN 'live'
        WHEN resumes_at IS NULL THEN 'buffered'
        ELSE 'drained'
    END AS outcome,
    if(stream_status = 'RUNNING', received_at, resumes_at) AS ingested_at
FROM live_deliveries
JOIN delivery_states USING (delivery_id)
WHERE stream_status IN ('RUNNING', 'PAUSED', 'FAILED', 'PENDING')
WINDOW message AS (PARTITION BY org_id, channel_id, ts)
QUALIFY row_number() OVER (message ORDER BY received_at, delivery_id) = 1
