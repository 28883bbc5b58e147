SELECT
    'bronze_' || service || '_' || lower(object_name) AS table_name,
    organisation_id,
    sum(versions)::BIGINT AS raw_rows,
    count(*) AS current_rows,
    count(*) FILTER (versions > 1) AS repeated_keys,
    max(versions) AS max_versions
FROM (
    SELECT service, object_name, organisation_id, id, count(*) AS versions
    FROM typed_records
    WHERE is_valid
    GROUP BY ALL
)
GROUP BY ALL
