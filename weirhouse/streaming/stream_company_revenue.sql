SELECT
    organisation_id, company_id, company_name,
    count(*) AS deals,
    count(*) FILTER (deal_stage = 'closedwon') AS won_deals,
    coalesce(sum(deal_amount) FILTER (deal_stage = 'closedwon'), 0) AS won_amount,
    coalesce(sum(deal_amount) FILTER (
        coalesce(deal_stage, '') NOT IN ('closedwon', 'closedlost')
    ), 0) AS open_amount
FROM deal_overview
WHERE company_id IS NOT NULL
GROUP BY ALL
