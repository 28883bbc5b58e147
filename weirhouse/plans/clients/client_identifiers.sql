-- Accounts, their contacts and companies, with names and domains in the form they are compared in.
SELECT
    organisation_id, object_name, id, account_id, name,
    nullif(lower(trim(name, blanks)), '') AS clean_name,
    nullif(coalesce(
        regexp_extract(lower(trim(email, blanks)), '@([^@]*)$', 1),
        regexp_replace(lower(trim(r.domain, blanks)), '^www\.', '')
    ), '') AS domain
FROM current_records AS r, (SELECT ' ' || chr(9) || chr(10) || chr(13) AS blanks)
WHERE object_name IN ('Accounts', 'Companies')
    OR (service = 'salesforce' AND object_name = 'Contacts')
