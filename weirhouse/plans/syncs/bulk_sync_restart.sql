SELECT
    f.run_id, f.org_id, f.object_name,
    coalesce(min(s.created_at) AT TIME ZONE 'UTC', min(f.fetched_at))::DATE AS run_date,
    count(DISTINCT f.page_id) FILTER (f.is_final) AS pages,
    count(*) FILTER (f.is_final AND r.is_valid) AS row_count,
    count(*) FILTER (f.is_final AND NOT r.is_valid) AS dead_letters
FROM page_fetches AS f
LEFT JOIN typed_records AS r USING (service, page_id)
LEFT JOIN sync_runs AS s ON s.run_id = f.run_id
WHERE f.service = 'salesforce'
GROUP BY ALL
