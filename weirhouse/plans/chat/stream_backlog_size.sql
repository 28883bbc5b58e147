WITH backlogs AS (
    SELECT
        org_id, resumes_at,
        count(DISTINCT (channel_id, ts)) AS messages, min(received_at) AS oldest
    FROM live_deliveries
    JOIN delivery_states USING (delivery_id)
    WHERE stream_status IN ('PAUSED', 'FAILED', 'PENDING')
    GROUP BY ALL
)
SELECT
    org_id, status,
    coalesce(max(messages) FILTER (resumes_at IS NULL), 0) AS backlog,
    min(oldest) FILTER (resumes_at IS NULL) AS oldest_received_at,
    coalesce(max(messages), 0) AS peak_backlog
FROM (
    SELECT org_id, last(status ORDER BY changed_at, change_id) AS status
    FROM stream_states
    GROUP BY ALL
)
LEFT JOIN backlogs USING (org_id)
GROUP BY ALL
