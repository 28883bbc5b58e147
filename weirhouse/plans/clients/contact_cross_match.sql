SELECT
    organisation_id,
    address AS email,
    count(*) FILTER (service = 'salesforce' AND object_name = 'Contacts') AS bulk_contacts,
    count(*) FILTER (object_name = 'Leads') AS bulk_leads,
    count(*) FILTER (service = 'hubspot') AS crm_contacts,
    crm_contacts > 0 AND bulk_contacts + bulk_leads > 0 AS in_both_systems,
    last(lifecycle_stage ORDER BY updated_at NULLS FIRST, id) FILTER (service = 'hubspot')
        AS lifecycle_stage
FROM (
    SELECT *, lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) AS address
    FROM current_records
)
WHERE object_name IN ('Contacts', 'Leads') AND contains(address, '@')
GROUP BY organisation_id, address
