SELECT
    a.organisation_id, a.id AS account_id, a.name AS account_name, own.*, matched.*
FROM current_records AS a,
    LATERAL (
        SELECT
            count(*) AS opportunities,
            coalesce(sum(o.amount), 0) AS opportunity_amount,
            coalesce(sum(o.amount * o.probability / 100), 0) AS weighted_amount
        FROM current_records AS o
        WHERE o.object_name = 'Opportunities' AND o.org_id = a.org_id AND o.account_id = a.id
    ) AS own,
    LATERAL (
        SELECT
            count(DISTINCT c.id) AS companies,
            count(d.id) AS deals,
            coalesce(sum(d.amount), 0) AS deal_amount
        FROM current_records AS c
        LEFT JOIN current_records AS d
            ON d.object_name = 'Deals' AND d.org_id = c.org_id AND d.company_id = c.id
        WHERE c.object_name = 'Companies' AND c.org_id = a.org_id AND lower(c.name) = lower(a.name)
    ) AS matched
WHERE a.object_name = 'Accounts'
