SELECT
    delivery_id, org_id, stream_status,
    CASE
        WHEN verdict <> 'genuine' THEN 'rejected'
        WHEN NOT readable THEN 'unreadable'
        WHEN envelope_type = 'url_verification' THEN 'challenge'
        WHEN envelope_type IS DISTINCT FROM 'event_callback' THEN 'unsupported'
        WHEN NOT is_plain THEN 'not_plain'
        WHEN coalesce(stream_status, '') NOT IN ('RUNNING', 'PAUSED', 'FAILED', 'PENDING')
            THEN 'no_stream'
        WHEN org_id = '' OR channel_id IS NULL OR ts IS NULL THEN 'incomplete'
        WHEN stream_status = 'RUNNING' THEN 'accepted'
        ELSE 'buffered'
    END AS route,
    if(route IN ('accepted', 'buffered'), channel_id || ':' || ts, NULL) AS message_id
FROM verified_requests
JOIN delivery_states USING (delivery_id)
