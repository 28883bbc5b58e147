SELECT
    a.organisation_id, a.id AS account_id, a.name AS account_name,
    count(*) FILTER (n.object_name = 'Companies') AS companies,
    count(*) FILTER (n.object_name = 'Accounts') AS accounts,
    CASE
        WHEN a.name IS NULL THEN 'no_name'
        WHEN companies = 0 THEN 'unmatched'
        WHEN companies = 1 AND accounts = 1 THEN 'unique'
        ELSE 'ambiguous'
    END AS match_status,
    if(match_status = 'unique', max(n.id) FILTER (n.object_name = 'Companies'), NULL) AS company_id
FROM current_records AS a
LEFT JOIN current_records AS n ON n.org_id = a.org_id AND lower(n.name) = lower(a.name)
WHERE a.object_name = 'Accounts'
GROUP BY a.organisation_id, a.id, a.name
