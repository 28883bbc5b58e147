SELECT
    organisation_id, id, first_name, last_name, email, phone, account_id, created_date,
    (row_number() OVER (PARTITION BY org_id ORDER BY id))::INT AS position,
    greatest(count(*) OVER (PARTITION BY org_id) - 10000, 0) AS left_out
FROM current_records
WHERE service = 'salesforce' AND object_name = 'Contacts'
QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY id) <= 10000
