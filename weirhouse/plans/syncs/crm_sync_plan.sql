WITH requests AS (
    SELECT
        * REPLACE (requested_at AT TIME ZONE 'UTC' AS requested_at),
        max(r.requested_at) FILTER (action = 'reset_mark') OVER (
            PARTITION BY org_id, object_name ORDER BY r.requested_at
        ) AT TIME ZONE 'UTC' AS reset_at
    FROM sync_requests AS r
),
marked AS (
    SELECT *, (
        SELECT max(mark) FROM completed_run_marks AS m
        WHERE m.org_id = r.org_id AND m.object_name = r.object_name
            AND ended_at <= requested_at AND (reset_at IS NULL OR ended_at > reset_at)
    ) AS mark,
    object_name IN (SELECT object_name FROM object_fields WHERE service = 'hubspot') AS known
    FROM requests AS r
    WHERE action IN ('sync', 'full_refresh')
)
SELECT
    request_id, org_id, object_name,
    CASE
        WHEN NOT known THEN 'refused'
        WHEN action = 'full_refresh' OR object_name IN ('Pipelines', 'Owners') OR mark IS NULL
            THEN 'full'
        ELSE 'incremental'
    END AS mode,
    CASE WHEN mode = 'incremental' THEN mark - INTERVAL 60 SECOND END AS since
FROM marked
