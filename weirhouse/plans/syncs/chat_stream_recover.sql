WITH received AS (
    SELECT
        org_id, channel_id,
        count(DISTINCT ts) FILTER (received_at < TIMESTAMP '2026-03-01') AS ingested,
        count(DISTINCT ts) FILTER (received_at >= TIMESTAMP '2026-03-01') AS drained,
        count(DISTINCT ts) AS messages,
        max(sent) AS old_mark
    FROM live_deliveries
    WHERE received_at < TIMESTAMP '2026-03-04'
    GROUP BY ALL
)
SELECT
    r.org_id, r.channel_id, ingested, drained,
    messages - ingested AS drained_new,
    count(DISTINCT ts) AS caught_up,
    messages + caught_up AS row_count,
    coalesce(max(sent), old_mark) AS mark
FROM received AS r
LEFT JOIN history_rows AS h
    ON h.org_id = r.org_id AND h.channel_id = r.channel_id
    AND sent > old_mark AND (coalesce(parent_ts, '') = '' OR parent_sent > old_mark)
GROUP BY r.org_id, r.channel_id, ingested, drained, messages, old_mark
