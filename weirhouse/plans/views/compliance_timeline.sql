SELECT
    organisation_id, message_id, channel_id, channel_name, user_id, user_name,
    text, message_ts, thread_ts,
    if(thread_ts IS NULL, 'message', 'thread_reply') AS message_kind,
    coalesce(file_names, []) AS attached_files,
    coalesce(emojis, []) AS reactions,
    source, processing_date, inserted_at
FROM merged_messages
LEFT JOIN current_channels USING (organisation_id, channel_id)
LEFT JOIN current_users USING (organisation_id, user_id)
LEFT JOIN (
    SELECT organisation_id, channel_id, message_id, list_sort(list(file_name)) AS file_names
    FROM chat_file_rows
    GROUP BY ALL
) USING (organisation_id, channel_id, message_id)
LEFT JOIN (
    SELECT organisation_id, channel_id, message_id, list_sort(list(emoji)) AS emojis
    FROM chat_reaction_rows
    GROUP BY ALL
) USING (organisation_id, channel_id, message_id)
