WITH refreshes AS (
    SELECT service, org_id, object_name, run_id AS refresh_run_id, min(page_id) AS first_page
    FROM page_fetches
    WHERE readable AND endpoint = 'list'
        AND run_id IN (SELECT run_id FROM sync_runs WHERE status = 'COMPLETED')
    GROUP BY service, org_id, object_name, run_id
    QUALIFY row_number() OVER (PARTITION BY org_id, object_name ORDER BY max(page_id) DESC) = 1
)
SELECT
    object_name, organisation_id, id,
    page_id AS last_page_id, updated_at AS last_updated_at, refresh_run_id
FROM current_records
JOIN refreshes USING (service, org_id, object_name)
WHERE page_id < first_page
