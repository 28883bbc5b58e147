SELECT
    o.id AS salesforce_opportunity_id, o.name AS opportunity_name,
    o.stage_name AS salesforce_stage, o.amount AS salesforce_amount,
    o.probability AS salesforce_probability, o.account_id AS salesforce_account_id,
    a.name AS account_name, a.industry AS account_industry,
    d.id AS hubspot_deal_id, d.deal_name AS hubspot_deal_name,
    d.amount AS hubspot_amount, d.stage AS hubspot_stage, o.organisation_id
FROM current_records AS o
LEFT JOIN current_records AS a
    ON a.object_name = 'Accounts' AND a.org_id = o.org_id AND a.id = o.account_id
LEFT JOIN current_records AS c
    ON c.object_name = 'Companies' AND c.org_id = o.org_id AND lower(c.name) = lower(a.name)
LEFT JOIN current_records AS d
    ON d.object_name = 'Deals' AND d.org_id = o.org_id AND d.company_id = c.id
WHERE o.object_name = 'Opportunities'
