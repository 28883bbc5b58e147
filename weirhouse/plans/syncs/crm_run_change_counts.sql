WITH readings AS (
    SELECT *, row(
        email, first_name, last_name, lifecycle_stage, name, domain, industry, employee_count,
        deal_name, stage, amount, pipeline, company_id, subject, status, priority, deal_id,
        product_id, quantity, unit_price, type, contact_id, body, label, display_order, active,
        team_id, updated_at
    ) AS fields
    FROM typed_records
    WHERE service = 'hubspot' AND is_valid
    QUALIFY row_number() OVER (
        PARTITION BY run_id, org_id, object_name, id ORDER BY page_id DESC, position DESC
    ) = 1
),
compared AS (
    SELECT
        run_id, org_id, object_name,
        row_number() OVER record = 1 AS is_first,
        fields IS NOT DISTINCT FROM lag(fields) OVER record AS is_same,
        updated_at < lag(updated_at) OVER record AS is_older
    FROM readings
    WINDOW record AS (PARTITION BY org_id, object_name, id ORDER BY page_id, position)
)
SELECT
    run_id, org_id, object_name,
    count(*) FILTER (is_first) AS inserted,
    count(*) FILTER (NOT is_first AND NOT is_same) AS changed,
    count(*) FILTER (NOT is_first AND is_same) AS unchanged,
    count(*) FILTER (is_older) AS stale
FROM compared
GROUP BY ALL
