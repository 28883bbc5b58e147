WITH loads AS (
    SELECT *, fetched_at < TIMESTAMP '2026-03-01' AS is_first
    FROM typed_records
    WHERE service = 'hubspot'
),
cut_offs AS (
    SELECT org_id, object_name, max(updated_at) - INTERVAL 60 SECOND AS since
    FROM loads
    WHERE is_first
        AND object_name NOT IN ('Pipelines', 'Owners')
        AND run_id IN (SELECT run_id FROM sync_runs WHERE status = 'COMPLETED')
    GROUP BY ALL
)
SELECT
    object_name, organisation_id, id, page_id, updated_at,
    CASE WHEN is_first THEN 'first' WHEN since IS NULL THEN 'full' ELSE 'incremental' END
        AS loaded_by,
    since
FROM loads
LEFT JOIN cut_offs USING (org_id, object_name)
WHERE is_valid AND (is_first OR since IS NULL OR updated_at >= since)
QUALIFY row_number() OVER (
    PARTITION BY object_name, org_id, id ORDER BY is_first, page_id DESC, position DESC
) = 1
