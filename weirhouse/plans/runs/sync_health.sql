WITH runs AS (
    SELECT * REPLACE (
        coalesce(nullif(org_id, ''), 'org1') AS org_id, coalesce(object_name, '') AS object_name
    )
    FROM sync_runs
)
SELECT
    service, org_id, object_name,
    count(*) AS runs,
    count(*) FILTER (status = 'COMPLETED') AS completed_runs,
    count(*) FILTER (status = 'FAILED') AS failed_runs,
    sum(retry_count)::BIGINT AS retries,
    completed_at AT TIME ZONE 'UTC' AS last_completed_at,
    count(*) FILTER (status = 'FAILED' AND coalesce(updated_at > completed_at, true))
        AS failures_since,
    last(error ORDER BY updated_at, run_id) FILTER (status = 'FAILED') AS last_error,
    median(greatest(epoch_us(updated_at) - epoch_us(created_at), 0) / 1e6)
        FILTER (status = 'COMPLETED') AS median_seconds
FROM (
    SELECT *, max(updated_at) FILTER (status = 'COMPLETED') OVER (
        PARTITION BY service, org_id, object_name
    ) AS completed_at
    FROM runs
)
GROUP BY ALL
