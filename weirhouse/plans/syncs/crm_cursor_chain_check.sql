WITH RECURSIVE pages AS (
    SELECT * FROM page_fetches WHERE service = 'hubspot' AND is_final
),
steps AS (
    SELECT here.page_id, there.page_id AS next_page_id
    FROM pages AS here
    LEFT JOIN pages AS there
        ON there.run_id = here.run_id AND there.org_id = here.org_id
        AND there.object_name = here.object_name AND there.page_key = here.next_cursor
),
visited AS (
    SELECT page_id FROM pages WHERE page_key = ''
    UNION
    SELECT next_page_id FROM visited JOIN steps USING (page_id) WHERE next_page_id IS NOT NULL
)
SELECT
    run_id, org_id, object_name,
    CASE
        WHEN NOT bool_or(reached) THEN 'no_start'
        WHEN bool_or(reached AND next_cursor IS NULL) THEN 'complete'
        WHEN bool_or(reached AND next_page_id IS NULL) THEN 'broken'
        ELSE 'loop'
    END AS outcome,
    max(next_cursor) FILTER (reached AND next_page_id IS NULL) AS missing_cursor,
    count(*) FILTER (reached) AS pages_reached,
    count(*) FILTER (is_final AND NOT reached) AS pages_unreached,
    sum(if(reached, len(results), 0))::BIGINT AS records_reached
FROM (SELECT *, page_id IN (FROM visited) AS reached FROM page_fetches WHERE service = 'hubspot')
LEFT JOIN steps USING (page_id)
GROUP BY ALL
