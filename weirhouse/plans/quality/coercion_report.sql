SELECT
    service, object_name, field_name,
    count(*) AS records,
    count(*) FILTER (as_string IS NULL) AS empty,
    count(*) FILTER (as_string IS NOT NULL AND is_null) AS malformed,
    count(*) FILTER (NOT is_null) AS typed,
    min(as_string) FILTER (is_null) AS example
FROM (
    SELECT *, CASE field_type
        WHEN 'float' THEN as_float IS NULL
        WHEN 'int' THEN as_int IS NULL
        WHEN 'bool' THEN as_bool IS NULL
        ELSE as_datetime IS NULL
    END AS is_null
    FROM field_values
    WHERE field_type <> 'string'
)
GROUP BY ALL
