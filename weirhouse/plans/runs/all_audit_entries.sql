-- Every audit entry, an earlier release's too, with the two states of a status change.
SELECT
    * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at),
    nullif(regexp_extract(change, '^([A-Z]+) -> ([A-Z]+)\.', 1), '') AS from_status,
    nullif(regexp_extract(change, '^([A-Z]+) -> ([A-Z]+)\.', 2), '') AS to_status
FROM (
    SELECT *, if(event = 'STATUS_CHANGE', detail, NULL) AS change
    FROM (SELECT *, false AS legacy FROM run_audit UNION ALL SELECT *, true FROM legacy_run_audit)
)
