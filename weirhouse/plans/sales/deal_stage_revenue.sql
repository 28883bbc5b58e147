SELECT
    organisation_id,
    coalesce(pipeline_id, '') AS pipeline_id,
    coalesce(deal_stage, '') AS deal_stage,
    pipeline_label,
    count(*) AS deals,
    count(deal_amount) AS priced_deals,
    coalesce(sum(deal_amount), 0) AS total_amount,
    avg(deal_amount) AS mean_amount
FROM deal_overview
GROUP BY ALL
