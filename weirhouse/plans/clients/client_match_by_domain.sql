SELECT
    a.organisation_id, a.id AS account_id, c.id AS company_id, c.domain,
    count(*) AS contacts,
    coalesce(lower(a.name) = lower(c.name), false) AS same_name
FROM client_identifiers AS a
JOIN client_identifiers AS p ON p.organisation_id = a.organisation_id AND p.account_id = a.id
JOIN client_identifiers AS c ON c.organisation_id = a.organisation_id AND c.domain = p.domain
WHERE a.object_name = 'Accounts' AND c.object_name = 'Companies'
GROUP BY ALL
