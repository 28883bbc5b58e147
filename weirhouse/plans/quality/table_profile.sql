WITH cells AS (
    SELECT
        service, v.object_name, field_name, org_id,
        field_name <> 'organisation_id' AND CASE field_type
            WHEN 'string' THEN as_string IS NULL
            WHEN 'float' THEN as_float IS NULL
            WHEN 'int' THEN as_int IS NULL
            WHEN 'bool' THEN as_bool IS NULL
            ELSE as_datetime IS NULL
        END AS is_null
    FROM field_values AS v
    JOIN current_records USING (service, page_id, position)
)
SELECT
    table_name, field_name AS column_name, position, field_type AS column_type,
    count(org_id) AS row_count,
    count(*) FILTER (is_null) AS null_count,
    count(*) FILTER (org_id = 'org1') AS tenant_row_count,
    count(*) FILTER (org_id = 'org1' AND is_null) AS tenant_null_count
FROM object_fields
LEFT JOIN cells USING (service, object_name, field_name)
GROUP BY ALL
