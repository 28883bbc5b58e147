SELECT
    format(
        'slack/{}/{}/channel_id={}/processing_date={}/{}.parquet',
        source, org_id, channel_id, day::DATE::VARCHAR, name
    ) AS path,
    source,
    count(DISTINCT (org_id, channel_id, ts)) AS messages
FROM (
    SELECT
        source, h.org_id, channel_id, ts,
        coalesce(created_at AT TIME ZONE 'UTC', inserted_at) AS day,
        'part-' || coalesce(sha1(nullif(page_cursor, ''))[:12], '0') AS name
    FROM history_rows AS h
    LEFT JOIN sync_runs USING (run_id)
    UNION ALL
    SELECT
        source, org_id, channel_id, ts,
        coalesce(make_timestamp((sent * 1000000)::BIGINT), received_at),
        replace(message_id, ':', '_')
    FROM live_deliveries
)
GROUP BY ALL
