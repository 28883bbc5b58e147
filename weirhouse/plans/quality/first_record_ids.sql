-- The table sample without its JSON, whose spelling SQL cannot state.
SELECT
    'bronze_' || service || '_' || lower(object_name) AS table_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY id))::INT AS sample_no,
    count(*) OVER (PARTITION BY table_name) AS row_count,
    id
FROM current_records
WHERE org_id = 'org1'
QUALIFY sample_no <= 10
