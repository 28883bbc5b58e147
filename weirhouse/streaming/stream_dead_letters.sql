SELECT
    delivery_id, org_id, received_at,
    if(readable, 'missing channel or ts', 'unreadable body') AS reason,
    body AS record
FROM verified_requests
WHERE verdict = 'genuine' AND (
    NOT readable
    OR (envelope_type = 'event_callback' AND is_plain AND (channel_id IS NULL OR ts IS NULL))
)
