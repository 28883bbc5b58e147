-- Each message as it was last fetched.
SELECT *
FROM history_rows
QUALIFY row_number() OVER (PARTITION BY org_id, channel_id, ts ORDER BY fetched_at DESC, row_id) = 1
