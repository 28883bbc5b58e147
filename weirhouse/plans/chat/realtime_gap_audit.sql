SELECT
    organisation_id, channel_id, message_id, message_ts, mark,
    CASE
        WHEN mark IS NULL THEN 'no_mark'
        WHEN sent <= mark THEN 'below_mark'
        WHEN try_cast(regexp_extract(thread_ts, '^\d{1,11}(\.\d{1,6})?$') AS DECIMAL(20, 6)) <= mark
            THEN 'old_thread'
        ELSE 'recoverable'
    END AS cause
FROM history_messages
ANTI JOIN live_deliveries USING (org_id, channel_id, ts)
LEFT JOIN (
    SELECT org_id, channel_id, max(sent) AS mark FROM live_deliveries GROUP BY ALL
) USING (org_id, channel_id)
WHERE coalesce(subtype, '') = '' AND coalesce(bot_id, '') = '' AND sent >= 1769904000
