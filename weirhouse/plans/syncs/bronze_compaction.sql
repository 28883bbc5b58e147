SELECT
    processing_date,
    count(*) AS rows_before,
    (SELECT count(*) FROM merged_messages AS m WHERE m.processing_date = v.processing_date)
        AS rows_after
FROM (
    SELECT DISTINCT org_id, channel_id, ts, inserted_at, processing_date FROM history_rows
    UNION ALL
    SELECT org_id, channel_id, ts, inserted_at, processing_date FROM live_deliveries
) AS v
GROUP BY processing_date
