SELECT
    run_id, service, object_name, org_id, status,
    coalesce(row_count, 0) AS row_count,
    retry_count, error,
    created_at AT TIME ZONE 'UTC' AS created_at,
    ((greatest(epoch_us(updated_at) - epoch_us(r.created_at), 0) + 5000) // 10000) / 100
        AS duration_seconds,
    row_number() OVER (PARTITION BY service ORDER BY r.created_at DESC, run_id DESC) AS position
FROM sync_runs AS r
