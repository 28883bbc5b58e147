WITH checked (organisation_id, check_name, met) AS (
    SELECT organisation_id, 'table_rows', true FROM current_records
    UNION ALL
    SELECT organisation_id, 'deal_rows', true FROM current_records WHERE object_name = 'Deals'
    UNION ALL
    SELECT organisation_id, 'deals_joined', company_name <> '' AND pipeline_label <> ''
    FROM deal_overview
    UNION ALL
    SELECT organisation_id, 'opportunities_kept', true
    FROM current_records
    WHERE object_name = 'Opportunities'
    UNION ALL
    SELECT organisation_id, 'opportunities_joined', count(hubspot_deal_id) > 0
    FROM client_360_deals
    GROUP BY organisation_id, salesforce_opportunity_id
    UNION ALL
    SELECT organisation_id, 'timeline_rows', true FROM merged_messages
    UNION ALL
    SELECT organisation_id, 'messages_joined', channel_name <> '' AND user_name <> ''
    FROM compliance_timeline
)
SELECT
    organisation_id, check_name,
    count(*) AS expected, count(*) FILTER (met) AS actual, expected = actual AS passed
FROM checked
GROUP BY organisation_id, check_name
