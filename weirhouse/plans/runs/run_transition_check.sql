WITH entered AS (
    SELECT
        *,
        lag(coalesce(to_status, 'PENDING')) OVER run AS status_before,
        lag(from_status) OVER run AS from_before
    FROM all_audit_entries
    WHERE event = 'CREATED' OR to_status IS NOT NULL
    WINDOW run AS (PARTITION BY run_id ORDER BY created_at, audit_id)
)
SELECT
    audit_id, run_id, created_at, from_status, to_status, status_before,
    CASE
        WHEN from_status || ' ' || to_status NOT IN (
            'PENDING RUNNING', 'PAUSED RUNNING', 'FAILED RUNNING', 'RUNNING PAUSED',
            'RUNNING COMPLETED', 'PENDING FAILED', 'RUNNING FAILED', 'PENDING CANCELLED',
            'RUNNING CANCELLED', 'PAUSED CANCELLED', 'FAILED CANCELLED'
        ) THEN 'illegal'
        WHEN from_status = from_before AND to_status = status_before THEN 'repeated'
        WHEN from_status IS DISTINCT FROM status_before THEN 'gap'
    END AS finding
FROM entered
WHERE to_status IS NOT NULL AND finding IS NOT NULL
