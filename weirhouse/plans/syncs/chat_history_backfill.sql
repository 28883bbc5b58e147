SELECT
    organisation_id, channel_id, message_id, user_id, text, message_ts, thread_ts, source,
    processing_date, inserted_at
FROM history_messages
