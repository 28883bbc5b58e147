SELECT
    audit_id, run_id, service,
    (row_number() OVER (PARTITION BY run_id ORDER BY e.created_at, audit_id))::INT AS step,
    event, detail, e.created_at, from_status, to_status
FROM audit_entries AS e
JOIN sync_runs USING (run_id)
