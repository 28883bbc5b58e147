-- How each run ends, without the wording of its error.
WITH gaps AS (
    SELECT service, run_id, org_id, object_name, min(first_id) AS gap
    FROM (
        SELECT service, run_id, org_id, object_name, min(page_id) AS first_id
        FROM page_fetches
        GROUP BY service, run_id, org_id, object_name, page_key
        HAVING NOT bool_or(readable)
    )
    GROUP BY ALL
), judged AS (
    SELECT *, is_final AND (gap IS NULL OR service = 'hubspot' AND page_id < gap) AS loaded
    FROM page_fetches LEFT JOIN gaps USING (service, run_id, org_id, object_name)
), ended AS (
    SELECT
        service, f.run_id, f.org_id, f.object_name,
        any_value(gap) IS NOT NULL
            OR last(f.next_cursor ORDER BY page_id) FILTER (loaded) IS NOT NULL AS failed,
        count(*) FILTER (loaded AND is_valid) AS row_count,
        count(*) FILTER (loaded AND NOT is_valid) AS dead_letters,
        max(updated_at) FILTER (loaded) AS newest
    FROM judged AS f LEFT JOIN typed_records USING (service, page_id)
    GROUP BY service, f.run_id, f.org_id, f.object_name
    UNION ALL
    SELECT 'slack', run_id, org_id, 'historical', NOT bool_and(completed), sum(row_count)::BIGINT, 0, NULL
    FROM chat_backfill_resume
    GROUP BY run_id, org_id
)
SELECT
    service, run_id, org_id, object_name, if(failed, 'FAILED', 'COMPLETED') AS status,
    row_count, dead_letters,
    max(newest) FILTER (NOT failed) OVER (PARTITION BY service, org_id, object_name) AS mark
FROM ended
