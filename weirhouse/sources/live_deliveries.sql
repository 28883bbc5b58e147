-- Every genuine delivery of a plain user message, with its message fields.
SELECT
    delivery_id, org_id, received_at, channel_id, ts,
    org_id AS organisation_id,
    channel_id || ':' || ts AS message_id,
    coalesce(nullif(document ->> '$.event.user', ''), 'unknown') AS user_id,
    coalesce(document ->> '$.event.text', '') AS text,
    ts AS message_ts,
    nullif(nullif(document ->> '$.event.thread_ts', ''), ts) AS thread_ts,
    'realtime' AS source,
    received_at AS inserted_at,
    received_at::DATE AS processing_date,
    try_cast(regexp_extract(ts, '^\d{1,11}(\.\d{1,6})?$') AS DECIMAL(20, 6)) AS sent
FROM verified_requests
WHERE verdict = 'genuine' AND envelope_type = 'event_callback' AND is_plain
    AND org_id <> '' AND channel_id IS NOT NULL AND ts IS NOT NULL
