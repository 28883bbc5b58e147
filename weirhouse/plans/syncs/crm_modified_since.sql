SELECT
    object_name, organisation_id, id, updated_at,
    row_number() OVER (PARTITION BY object_name, org_id ORDER BY updated_at, id) AS position
FROM current_records
WHERE object_name NOT IN ('Pipelines', 'Owners')
    AND updated_at >= TIMESTAMP '2026-03-01' - INTERVAL 60 SECOND
