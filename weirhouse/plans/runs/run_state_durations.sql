WITH visits AS (
    SELECT *, if(event = 'CREATED', 'PENDING', to_status) AS status
    FROM audit_entries
    WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY run_id ORDER BY created_at, audit_id
    )
)
SELECT
    run_id, status,
    count(*) AS visits,
    coalesce(sum(epoch_us(left_at) - epoch_us(created_at)), 0) / 1e6 AS seconds,
    bool_or(left_at IS NULL) AS is_last
FROM (
    SELECT *, lead(created_at) OVER (PARTITION BY run_id ORDER BY created_at, audit_id) AS left_at
    FROM visits
)
GROUP BY ALL
