WITH held AS (
    SELECT run_id, 'run' AS kind,
           status IN ('COMPLETED', 'CANCELLED')
               AND updated_at AT TIME ZONE 'UTC' < TIMESTAMP '2026-03-01' AS is_old
    FROM sync_runs
    UNION ALL SELECT run_id, 'entry', false FROM run_audit
    UNION ALL SELECT run_id, 'letter', false FROM invalid_records
)
SELECT
    run_id,
    bool_or(kind = 'run') AND NOT bool_or(is_old) AS in_ledger,
    count(*) FILTER (kind = 'entry') AS audit_before,
    if(bool_or(is_old), 0, audit_before) AS audit_after,
    count(*) FILTER (kind = 'letter') AS dead_letters_before,
    if(bool_or(is_old), 0, dead_letters_before) AS dead_letters_after
FROM held
GROUP BY run_id
