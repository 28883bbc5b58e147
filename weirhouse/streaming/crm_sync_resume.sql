SELECT
    f.run_id, f.org_id, f.object_name,
    if(arg_max(f.endpoint, page_id) = 'search', 'incremental', 'full') AS mode,
    count(DISTINCT page_id) AS pages,
    count(*) FILTER (is_valid) AS row_count,
    count(*) FILTER (NOT is_valid) AS dead_letters,
    max(updated_at) AS max_updated_at,
    last(f.next_cursor ORDER BY page_id) AS resume_cursor,
    resume_cursor IS NULL AS completed
FROM page_fetches AS f
LEFT JOIN typed_records USING (service, page_id)
WHERE service = 'hubspot' AND f.is_final
GROUP BY f.run_id, f.org_id, f.object_name
