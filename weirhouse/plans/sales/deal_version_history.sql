WITH loads AS (
    SELECT
        *,
        row(deal_name, stage, amount, pipeline, company_id) AS state,
        row_number() OVER deal = 1 OR state IS DISTINCT FROM lag(state) OVER deal AS is_new
    FROM typed_records
    WHERE is_valid AND object_name = 'Deals'
    WINDOW deal AS (PARTITION BY org_id, id ORDER BY page_id, position)
),
versions AS (
    SELECT
        organisation_id, id AS deal_id, version, deal_name, stage, amount, pipeline, company_id,
        min(fetched_at) FILTER (is_new) AS valid_from,
        count(*) AS loads
    FROM (
        SELECT
            *,
            (count_if(is_new) OVER (PARTITION BY org_id, id ORDER BY page_id, position))::INT
                AS version
        FROM loads
    )
    GROUP BY ALL
)
SELECT
    * EXCLUDE (loads),
    lead(valid_from) OVER (PARTITION BY organisation_id, deal_id ORDER BY version) AS valid_to,
    loads,
    valid_to IS NULL AS is_current
FROM versions
