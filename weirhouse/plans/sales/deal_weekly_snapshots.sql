SELECT
    snapshot_date, organisation_id, coalesce(stage, '') AS stage,
    count(*) AS deals, coalesce(sum(amount), 0) AS total_amount
FROM (
    SELECT *
    FROM (SELECT DATE '2026-02-09' + 7 * range::INT AS snapshot_date FROM range(6))
    JOIN typed_records ON fetched_at < snapshot_date
    WHERE is_valid AND object_name = 'Deals'
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, org_id, id ORDER BY page_id DESC, position DESC
    ) = 1
)
GROUP BY ALL
