SELECT
    organisation_id, user_id,
    make_timestamp((sent * 1000000)::BIGINT)::DATE AS message_date,
    user_name,
    count(*) AS messages, count(thread_ts) AS replies, count(DISTINCT channel_id) AS channels
FROM merged_messages
LEFT JOIN current_users USING (organisation_id, user_id)
WHERE sent IS NOT NULL
GROUP BY ALL
