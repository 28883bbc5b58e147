SELECT
    organisation_id, channel_id, message_id,
    (
        SELECT last(name ORDER BY listing_id) FROM chat_channels AS c
        WHERE c.org_id = d.org_id AND c.id = channel_id
            AND fetched_at AT TIME ZONE 'UTC' <= received_at
    ) AS channel_name,
    user_id,
    (
        SELECT last(coalesce(real_name, '') ORDER BY listing_id) FROM chat_users AS u
        WHERE u.org_id = d.org_id AND u.id = user_id
            AND fetched_at AT TIME ZONE 'UTC' <= received_at
    ) AS user_name,
    text, message_ts, thread_ts,
    if(thread_ts IS NULL, 'message', 'thread_reply') AS message_kind,
    received_at
FROM live_deliveries AS d
QUALIFY row_number() OVER (
    PARTITION BY org_id, channel_id, ts ORDER BY received_at, delivery_id
) = 1
