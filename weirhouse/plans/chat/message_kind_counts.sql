SELECT
    organisation_id,
    if(thread_ts IS NULL, 'message', 'thread_reply') AS message_kind,
    count(*) AS messages
FROM merged_messages
GROUP BY ALL
