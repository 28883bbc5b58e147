SELECT
    object_name, organisation_id, id, page_id, name, industry, annual_revenue, billing_city,
    billing_country, created_date, first_name, last_name, email, phone, account_id, stage_name,
    amount, probability, close_date, company, status, lead_source, subject, priority, who_id,
    activity_date, case_number, origin, product_code, family, is_active, product_id, pricebook_id,
    unit_price, contract_term_months, start_date, serial_number, install_date
FROM current_records
WHERE service = 'salesforce'
