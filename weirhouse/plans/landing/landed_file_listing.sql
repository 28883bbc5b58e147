SELECT
    path,
    segments[1] AS service,
    segments[if(service = 'hubspot', 2, 3)] AS org_id,
    segments[if(service = 'hubspot', 3, 2)] AS dataset,
    segments[-1] AS file_name,
    octet_length(content) AS size_bytes,
    modified_at AT TIME ZONE 'UTC' AS modified_at
FROM (SELECT *, string_split(path, '/') AS segments FROM landed_files)
WHERE len(segments) >= 4
    AND (service IN ('salesforce', 'slack') OR (service = 'hubspot' AND suffix(path, '.parquet')))
