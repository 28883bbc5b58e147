-- Every object's columns in order. A name without a type is a string.
SELECT
    service,
    object_name,
    'bronze_' || service || '_' || lower(object_name) AS table_name,
    split_part(field, ':', 1) AS field_name,
    coalesce(nullif(split_part(field, ':', 2), ''), 'string') AS field_type,
    position::INT AS position
FROM (
    VALUES
    ('salesforce', 'Accounts', 'name industry annual_revenue:float billing_city billing_country
        created_date:datetime'),
    ('salesforce', 'Contacts', 'first_name last_name email phone account_id created_date:datetime'),
    ('salesforce', 'Opportunities', 'name stage_name amount:float probability:float account_id
        close_date:datetime'),
    ('salesforce', 'Leads', 'first_name last_name company status email lead_source'),
    ('salesforce', 'Tasks', 'subject status priority who_id activity_date:datetime'),
    ('salesforce', 'Cases', 'case_number subject status priority origin account_id'),
    ('salesforce', 'Products', 'name product_code family is_active:bool'),
    ('salesforce', 'PricebookEntries', 'product_id pricebook_id unit_price:float is_active:bool'),
    ('salesforce', 'Contracts', 'account_id status contract_term_months:int start_date:datetime'),
    ('salesforce', 'Assets', 'name account_id serial_number status install_date:datetime'),
    ('hubspot', 'Contacts', 'email first_name last_name lifecycle_stage updated_at:datetime'),
    ('hubspot', 'Companies', 'name domain industry employee_count:int updated_at:datetime'),
    ('hubspot', 'Deals', 'deal_name stage amount:float pipeline company_id updated_at:datetime'),
    ('hubspot', 'Tickets', 'subject status priority pipeline updated_at:datetime'),
    ('hubspot', 'LineItems', 'deal_id product_id name quantity:int unit_price:float amount:float
        updated_at:datetime'),
    ('hubspot', 'Engagements', 'type contact_id deal_id body updated_at:datetime'),
    ('hubspot', 'Pipelines', 'label display_order:int active:bool updated_at:datetime'),
    ('hubspot', 'Owners', 'email first_name last_name team_id updated_at:datetime')
) AS objects (service, object_name, fields),
    unnest(regexp_extract_all('id organisation_id ' || fields, '\S+'))
        WITH ORDINALITY AS listed (field, position)
