WITH counted AS (
    SELECT *, coalesce(page_cursor, '') AS page
    FROM chat_history
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY run_id, org_id, channel_id, page)
)
SELECT
    run_id, org_id, channel_id,
    count(DISTINCT page) AS pages,
    count(DISTINCT (page, ts)) FILTER (
        org_id <> '' AND channel_id <> '' AND ts <> '' AND ts IS DISTINCT FROM parent_ts
    ) AS row_count,
    nullif(last(next_cursor ORDER BY fetched_at, row_id), '') AS resume_cursor,
    resume_cursor IS NULL AS completed
FROM counted
GROUP BY run_id, org_id, channel_id
