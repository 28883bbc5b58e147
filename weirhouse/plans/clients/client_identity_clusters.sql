WITH RECURSIVE members AS (
    SELECT *, if(object_name = 'Accounts', 'account:', 'company:') || id AS member
    FROM client_identifiers
    WHERE object_name <> 'Contacts'
),
links (organisation_id, member, other) AS (
    SELECT organisation_id, a.member, b.member
    FROM members AS a JOIN members AS b USING (organisation_id, clean_name)
    UNION
    SELECT organisation_id, a.member, b.member
    FROM members AS a JOIN members AS b USING (organisation_id, domain)
    UNION
    SELECT organisation_id, 'account:' || account_id, 'company:' || company_id
    FROM client_match_by_domain
    UNION
    SELECT organisation_id, 'company:' || company_id, 'account:' || account_id
    FROM client_match_by_domain
),
joined AS (
    SELECT organisation_id, member, member AS other FROM members
    UNION
    SELECT j.organisation_id, j.member, l.other
    FROM joined AS j
    JOIN links AS l ON l.organisation_id = j.organisation_id AND l.member = j.other
)
SELECT
    organisation_id, member,
    min(other) AS cluster_id,
    count(*) FILTER (other LIKE 'account:%') AS accounts,
    count(*) FILTER (other LIKE 'company:%') AS companies
FROM joined
GROUP BY ALL
