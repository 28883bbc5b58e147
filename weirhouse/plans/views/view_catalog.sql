WITH sizes AS (
    SELECT 'bronze_' || service || '_' || lower(object_name) AS source_table, count(*) AS size
    FROM current_records
    GROUP BY ALL
    UNION ALL SELECT 'bronze_slack_messages', count(*) FROM merged_messages
    UNION ALL SELECT 'slack_channels', count(*) FROM current_channels
    UNION ALL SELECT 'slack_users', count(*) FROM current_users
    UNION ALL SELECT 'slack_files', count(*) FROM chat_file_rows
    UNION ALL SELECT 'slack_reactions', count(*) FROM chat_reaction_rows
),
curated (view_name, sources, description) AS (
    VALUES
    (
        'v_hubspot_deal_pipeline',
        ['bronze_hubspot_deals', 'bronze_hubspot_companies', 'bronze_hubspot_pipelines'],
        'Every CRM deal with its company and the label of its sales process.'
    ),
    (
        'v_client_360_deals',
        [
            'bronze_salesforce_opportunities', 'bronze_salesforce_accounts',
            'bronze_hubspot_companies', 'bronze_hubspot_deals'
        ],
        'Every opportunity with its account and the CRM deals of companies of the same name.'
    ),
    (
        'v_slack_compliance_timeline',
        [
            'bronze_slack_messages', 'slack_channels', 'slack_users',
            'slack_files', 'slack_reactions'
        ],
        'Every chat message with its channel, sender, attached files and reactions, newest first.'
    )
)
SELECT view_name, source_table, coalesce(size, 0) AS source_rows, description
FROM (SELECT *, unnest(sources) AS source_table FROM curated)
LEFT JOIN sizes USING (source_table)
