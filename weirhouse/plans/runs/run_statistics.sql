SELECT
    CASE grouping(service, status) WHEN 1 THEN 'service' WHEN 2 THEN 'status' ELSE 'total' END
        AS dimension,
    coalesce(service, status, 'all') AS value,
    count(*) AS runs,
    coalesce(sum(row_count), 0)::BIGINT AS rows_extracted
FROM sync_runs
GROUP BY GROUPING SETS ((service), (status), ())
