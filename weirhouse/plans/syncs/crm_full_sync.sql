SELECT
    object_name, organisation_id, id, page_id, email, first_name, last_name, lifecycle_stage, name,
    domain, industry, employee_count, deal_name, stage, amount, pipeline, company_id, subject,
    status, priority, deal_id, product_id, quantity, unit_price, type, contact_id, body, label,
    display_order, active, team_id, updated_at
FROM current_records
WHERE service = 'hubspot'
