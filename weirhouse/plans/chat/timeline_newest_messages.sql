SELECT
    organisation_id, channel_id,
    (row_number() OVER (channel ORDER BY message_ts DESC))::INT AS position,
    message_id, message_ts, user_id, text, source,
    count(*) OVER channel AS channel_messages
FROM merged_messages
WINDOW channel AS (PARTITION BY organisation_id, channel_id)
QUALIFY position <= 10
