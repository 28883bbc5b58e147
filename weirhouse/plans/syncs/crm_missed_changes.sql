WITH versions AS (
    SELECT *
    FROM typed_records
    WHERE is_valid AND updated_at IS NOT NULL AND object_name NOT IN ('Pipelines', 'Owners')
    QUALIFY row_number() OVER (
        PARTITION BY object_name, org_id, id, updated_at ORDER BY page_id
    ) = 1
)
SELECT
    v.object_name, organisation_id, id, updated_at, page_id, v.run_id,
    max(m.mark) AS mark,
    (epoch_us(max(m.mark)) - epoch_us(updated_at)) / 1e6 AS seconds_behind
FROM versions AS v
JOIN completed_run_marks AS m
    ON m.org_id = v.org_id AND m.object_name = v.object_name
    AND m.run_id <> v.run_id AND ended_at <= fetched_at
GROUP BY v.object_name, organisation_id, id, updated_at, page_id, v.run_id
HAVING seconds_behind > 60
