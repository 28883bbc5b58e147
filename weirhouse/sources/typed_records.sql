-- Every record of both page logs, valid or not, with its page and its typed fields.
SELECT
    * EXCLUDE (results),
    org_id AS organisation_id,
    id IS NOT NULL AND org_id <> '' AS is_valid
FROM page_fetches
JOIN (
    SELECT
        service,
        page_id,
        position::INT AS position,
        any_value(as_string) FILTER (field_name = 'id') AS id,
        any_value(as_string) FILTER (field_name = 'name') AS name,
        any_value(as_string) FILTER (field_name = 'industry') AS industry,
        any_value(as_string) FILTER (field_name = 'billing_city') AS billing_city,
        any_value(as_string) FILTER (field_name = 'billing_country') AS billing_country,
        any_value(as_string) FILTER (field_name = 'first_name') AS first_name,
        any_value(as_string) FILTER (field_name = 'last_name') AS last_name,
        any_value(as_string) FILTER (field_name = 'email') AS email,
        any_value(as_string) FILTER (field_name = 'phone') AS phone,
        any_value(as_string) FILTER (field_name = 'account_id') AS account_id,
        any_value(as_string) FILTER (field_name = 'stage_name') AS stage_name,
        any_value(as_string) FILTER (field_name = 'company') AS company,
        any_value(as_string) FILTER (field_name = 'status') AS status,
        any_value(as_string) FILTER (field_name = 'lead_source') AS lead_source,
        any_value(as_string) FILTER (field_name = 'subject') AS subject,
        any_value(as_string) FILTER (field_name = 'priority') AS priority,
        any_value(as_string) FILTER (field_name = 'who_id') AS who_id,
        any_value(as_string) FILTER (field_name = 'case_number') AS case_number,
        any_value(as_string) FILTER (field_name = 'origin') AS origin,
        any_value(as_string) FILTER (field_name = 'product_code') AS product_code,
        any_value(as_string) FILTER (field_name = 'family') AS family,
        any_value(as_string) FILTER (field_name = 'product_id') AS product_id,
        any_value(as_string) FILTER (field_name = 'pricebook_id') AS pricebook_id,
        any_value(as_string) FILTER (field_name = 'serial_number') AS serial_number,
        any_value(as_string) FILTER (field_name = 'lifecycle_stage') AS lifecycle_stage,
        any_value(as_string) FILTER (field_name = 'domain') AS domain,
        any_value(as_string) FILTER (field_name = 'deal_name') AS deal_name,
        any_value(as_string) FILTER (field_name = 'stage') AS stage,
        any_value(as_string) FILTER (field_name = 'pipeline') AS pipeline,
        any_value(as_string) FILTER (field_name = 'company_id') AS company_id,
        any_value(as_string) FILTER (field_name = 'deal_id') AS deal_id,
        any_value(as_string) FILTER (field_name = 'type') AS type,
        any_value(as_string) FILTER (field_name = 'contact_id') AS contact_id,
        any_value(as_string) FILTER (field_name = 'body') AS body,
        any_value(as_string) FILTER (field_name = 'label') AS label,
        any_value(as_string) FILTER (field_name = 'team_id') AS team_id,
        any_value(as_float) FILTER (field_name = 'annual_revenue') AS annual_revenue,
        any_value(as_float) FILTER (field_name = 'amount') AS amount,
        any_value(as_float) FILTER (field_name = 'probability') AS probability,
        any_value(as_float) FILTER (field_name = 'unit_price') AS unit_price,
        any_value(as_int) FILTER (field_name = 'contract_term_months') AS contract_term_months,
        any_value(as_int) FILTER (field_name = 'employee_count') AS employee_count,
        any_value(as_int) FILTER (field_name = 'quantity') AS quantity,
        any_value(as_int) FILTER (field_name = 'display_order') AS display_order,
        any_value(as_bool) FILTER (field_name = 'is_active') AS is_active,
        any_value(as_bool) FILTER (field_name = 'active') AS active,
        any_value(as_datetime) FILTER (field_name = 'created_date') AS created_date,
        any_value(as_datetime) FILTER (field_name = 'close_date') AS close_date,
        any_value(as_datetime) FILTER (field_name = 'activity_date') AS activity_date,
        any_value(as_datetime) FILTER (field_name = 'start_date') AS start_date,
        any_value(as_datetime) FILTER (field_name = 'install_date') AS install_date,
        any_value(as_datetime) FILTER (field_name = 'updated_at') AS updated_at
    FROM field_values
    GROUP BY ALL
) USING (service, page_id)
