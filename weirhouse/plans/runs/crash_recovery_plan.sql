SELECT
    run_id, service, object_name,
    coalesce(nullif(org_id, ''), 'org1') AS org_id,
    status, owner,
    CASE
        WHEN control = 'cancel' THEN 'cancel'
        WHEN control = 'pause' AND status = 'RUNNING' THEN 'pause'
        WHEN (saved -> '$.completed') = 'true' THEN 'finalise'
        ELSE 'resume'
    END AS action,
    saved ->> '$.resume_cursor' AS resume_cursor,
    saved ->> '$.since' AS since
FROM (
    SELECT
        *,
        if(service = 'hubspot' AND json_valid(checkpoint), checkpoint, NULL)::JSON AS saved,
        TIMESTAMPTZ '2026-03-14 23:59:30+00' AS cutoff
    FROM sync_runs
)
WHERE (heartbeat_at IS NULL OR heartbeat_at < cutoff)
    AND (status = 'RUNNING' OR (status = 'PENDING' AND created_at < cutoff))
