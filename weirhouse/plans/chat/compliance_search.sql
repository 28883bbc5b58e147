SELECT
    organisation_id, channel_id, message_id, term,
    (len(string_split(lower(text), term)) - 1)::INT AS hits,
    channel_name, user_id, user_name, message_ts, text
FROM (
    SELECT *, unnest(['confidential', 'guarantee', 'off the record']) AS term FROM merged_messages
)
LEFT JOIN current_channels USING (organisation_id, channel_id)
LEFT JOIN current_users USING (organisation_id, user_id)
WHERE hits > 0
