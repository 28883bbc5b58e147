SELECT
    d.id AS deal_id, d.organisation_id, d.deal_name, d.stage AS deal_stage,
    d.amount AS deal_amount, d.pipeline AS pipeline_id, p.label AS pipeline_label,
    p.active AS pipeline_active, d.company_id, c.name AS company_name,
    c.industry AS company_industry, c.domain AS company_domain, d.updated_at AS deal_updated_at
FROM current_records AS d
LEFT JOIN current_records AS p
    ON p.object_name = 'Pipelines' AND p.org_id = d.org_id AND p.id = d.pipeline
LEFT JOIN current_records AS c
    ON c.object_name = 'Companies' AND c.org_id = d.org_id AND c.id = d.company_id
WHERE d.object_name = 'Deals'
