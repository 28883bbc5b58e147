SELECT
    r.organisation_id, r.channel_id, r.thread_ts,
    root.user_id AS root_user_id,
    count(*) AS replies,
    count(DISTINCT r.user_id) AS repliers,
    min(r.sent) AS first_reply_ts,
    max(r.sent) AS last_reply_ts,
    (
        first_reply_ts
        - try_cast(regexp_extract(r.thread_ts, '^\d{1,11}(\.\d{1,6})?$') AS DECIMAL(20, 6))
    )::DECIMAL(20, 6) AS first_reply_seconds
FROM merged_messages AS r
LEFT JOIN merged_messages AS root
    ON root.organisation_id = r.organisation_id AND root.channel_id = r.channel_id
    AND root.message_ts = r.thread_ts
WHERE r.thread_ts IS NOT NULL
GROUP BY r.organisation_id, r.channel_id, r.thread_ts, root.user_id
