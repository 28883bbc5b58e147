WITH marks AS (
    SELECT org_id, channel_id, max(sent) AS old_mark
    FROM live_deliveries
    WHERE received_at < TIMESTAMP '2026-03-01'
    GROUP BY ALL
),
caught AS (
    SELECT *
    FROM history_rows
    JOIN marks USING (org_id, channel_id)
    WHERE sent > old_mark AND (coalesce(parent_ts, '') = '' OR parent_sent > old_mark)
    QUALIFY row_number() OVER (
        PARTITION BY org_id, channel_id, ts ORDER BY fetched_at DESC, row_id
    ) = 1
)
SELECT
    organisation_id, channel_id, message_id, user_id, text, message_ts, thread_ts,
    'realtime' AS source,
    row_number() OVER (channel ORDER BY sent, ts) AS ingest_order,
    old_mark,
    max(sent) OVER channel AS new_mark
FROM caught
WINDOW channel AS (PARTITION BY org_id, channel_id)
