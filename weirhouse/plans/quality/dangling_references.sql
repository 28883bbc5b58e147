WITH relations (service, objects, field_name, target) AS (
    VALUES
    (
        'salesforce', ['Contacts', 'Opportunities', 'Cases', 'Contracts', 'Assets'],
        'account_id', 'Accounts'
    ),
    ('salesforce', ['Tasks'], 'who_id', 'Contacts'),
    ('salesforce', ['PricebookEntries'], 'product_id', 'Products'),
    ('hubspot', ['Deals'], 'company_id', 'Companies'),
    ('hubspot', ['Deals', 'Tickets'], 'pipeline', 'Pipelines'),
    ('hubspot', ['LineItems', 'Engagements'], 'deal_id', 'Deals'),
    ('hubspot', ['Engagements'], 'contact_id', 'Contacts')
)
SELECT
    r.service, r.organisation_id, r.object_name, v.field_name,
    count(*) AS records,
    count(*) FILTER (as_string IS NULL) AS empty_refs,
    count(as_string) FILTER (t.id IS NULL) AS dangling_refs,
    count(DISTINCT as_string) FILTER (t.id IS NULL) AS missing_ids
FROM current_records AS r
JOIN field_values AS v USING (service, page_id, position)
JOIN relations AS l
    ON l.service = r.service AND l.field_name = v.field_name
    AND list_contains(l.objects, r.object_name)
LEFT JOIN current_records AS t
    ON t.service = r.service AND t.org_id = r.org_id AND t.object_name = target AND t.id = as_string
GROUP BY ALL
