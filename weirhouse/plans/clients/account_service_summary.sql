SELECT
    a.organisation_id, a.id AS account_id, a.name AS account_name,
    count(*) FILTER (r.object_name = 'Contacts') AS contacts,
    count(*) FILTER (r.object_name = 'Cases') AS cases,
    count(*) FILTER (r.object_name = 'Cases' AND r.status IS DISTINCT FROM 'Closed') AS open_cases,
    count(*) FILTER (r.object_name = 'Contracts') AS contracts,
    coalesce(sum(r.contract_term_months), 0)::BIGINT AS contract_months,
    min(r.start_date) AS first_contract_start,
    count(*) FILTER (r.object_name = 'Assets') AS assets,
    max(r.install_date) AS last_install
FROM current_records AS a
LEFT JOIN current_records AS r ON r.org_id = a.org_id AND r.account_id = a.id
WHERE a.object_name = 'Accounts'
GROUP BY ALL
