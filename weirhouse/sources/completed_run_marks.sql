-- The newest time that each completed CRM run read, and when the run ended.
SELECT
    r.run_id, r.org_id, r.object_name,
    s.updated_at AT TIME ZONE 'UTC' AS ended_at,
    max(r.updated_at) AS mark
FROM typed_records AS r
JOIN sync_runs AS s ON s.run_id = r.run_id AND s.status = 'COMPLETED'
WHERE r.updated_at IS NOT NULL
GROUP BY ALL
