-- The usable rows of chat history, with their message fields.
SELECT
    * EXCLUDE (user_id, text, thread_ts),
    org_id AS organisation_id,
    channel_id || ':' || ts AS message_id,
    coalesce(nullif(user_id, ''), nullif(bot_id, ''), 'unknown') AS user_id,
    coalesce(text, '') AS text,
    ts AS message_ts,
    nullif(nullif(thread_ts, ''), ts) AS thread_ts,
    'historical' AS source,
    fetched_at AT TIME ZONE 'UTC' AS inserted_at,
    inserted_at::DATE AS processing_date,
    try_cast(regexp_extract(ts, '^\d{1,11}(\.\d{1,6})?$') AS DECIMAL(20, 6)) AS sent,
    try_cast(regexp_extract(parent_ts, '^\d{1,11}(\.\d{1,6})?$') AS DECIMAL(20, 6)) AS parent_sent
FROM chat_history
WHERE org_id <> '' AND channel_id <> '' AND ts <> '' AND ts IS DISTINCT FROM parent_ts
