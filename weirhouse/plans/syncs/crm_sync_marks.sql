SELECT
    'hubspot' AS service, org_id, object_name,
    max(mark) AS high_water_mark,
    replace(strftime(max(mark), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS high_water_text
FROM completed_run_marks AS m
WHERE NOT EXISTS (
    SELECT 1 FROM sync_requests AS r
    WHERE r.org_id = m.org_id AND r.object_name = m.object_name
        AND action = 'reset_mark' AND requested_at AT TIME ZONE 'UTC' >= ended_at
)
GROUP BY org_id, object_name
