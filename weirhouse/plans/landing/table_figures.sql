-- What the rebuilt tables must hold, per table and tenant.
WITH figures AS (
    SELECT
        'bronze_' || service || '_' || lower(v.object_name) AS table_name,
        org_id AS organisation_id,
        count(*) FILTER (CASE field_type
            WHEN 'string' THEN as_string IS NULL
            WHEN 'float' THEN as_float IS NULL
            WHEN 'int' THEN as_int IS NULL
            WHEN 'bool' THEN as_bool IS NULL
            ELSE as_datetime IS NULL
        END) AS nulls,
        sum(length(as_string)) FILTER (field_type = 'string') AS characters,
        max(as_datetime) FILTER (field_type = 'datetime') AS time
    FROM field_values AS v
    JOIN current_records USING (service, page_id, position)
    WHERE field_name NOT IN ('id', 'organisation_id')
    GROUP BY service, v.object_name, org_id, page_id, position
    UNION ALL
    SELECT 'bronze_slack_messages', organisation_id, (thread_ts IS NULL)::INT, length(text), inserted_at
    FROM merged_messages
)
SELECT
    table_name, organisation_id,
    count(*) AS row_count,
    sum(nulls)::BIGINT AS null_values,
    coalesce(sum(characters), 0)::BIGINT AS text_length,
    max(time) AS newest_time
FROM figures
GROUP BY ALL
