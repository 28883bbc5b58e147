-- The version of each message that was ingested last; at a tie the live one.
SELECT
    organisation_id, channel_id, message_id, user_id, text, message_ts, thread_ts, source,
    processing_date, inserted_at,
    bool_or(source = 'historical') OVER message AS in_history,
    bool_or(source = 'realtime') OVER message AS in_stream,
    sent
FROM (SELECT * FROM history_messages UNION ALL BY NAME SELECT * FROM live_deliveries)
WINDOW message AS (PARTITION BY org_id, channel_id, ts)
QUALIFY row_number() OVER (message ORDER BY inserted_at DESC, delivery_id DESC NULLS LAST) = 1
