SELECT
    tenant AS org_id, run_id, status,
    created_at AT TIME ZONE 'UTC' AS created_at,
    count(*) OVER (PARTITION BY tenant) AS live_runs,
    status = 'RUNNING' AS ingesting,
    row_number() OVER (ORDER BY r.created_at DESC, run_id DESC) = 1 AS newest_overall
FROM (SELECT *, coalesce(nullif(org_id, ''), 'org1') AS tenant FROM sync_runs) AS r
WHERE service = 'slack' AND object_name = 'realtime'
    AND status IN ('RUNNING', 'PAUSED', 'PENDING', 'FAILED')
QUALIFY row_number() OVER (PARTITION BY tenant ORDER BY r.created_at DESC, run_id DESC) = 1
