-- Every fetch of a page of a known object, and whether it is the last readable one of that page.
SELECT
    *,
    readable AND page_id = max(page_id) FILTER (readable) OVER (
        PARTITION BY service, run_id, org_id, object_name, page_key
    ) AS is_final
FROM (
    SELECT
        'salesforce' AS service, page_id, run_id, org_id, object_name,
        fetched_at AT TIME ZONE 'UTC' AS fetched_at,
        page_no::VARCHAR AS page_key,
        coalesce(body <> '', false) AS readable
    FROM bulk_pages
    UNION ALL BY NAME
    SELECT
        'hubspot' AS service, page_id, run_id, org_id, object_name, endpoint,
        fetched_at AT TIME ZONE 'UTC' AS fetched_at,
        coalesce(page_cursor, '') AS page_key,
        coalesce(json_type(document, '$.results') = 'ARRAY', false) AS readable,
        nullif(document ->> '$.paging.next.after', '') AS next_cursor,
        json_extract(document, '$.results[*]') AS results
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM crm_pages)
)
SEMI JOIN object_fields USING (service, object_name)
