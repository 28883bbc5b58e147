-- The numbers that the key sketches estimate.
SELECT table_name, sum(raw_rows)::BIGINT AS raw_rows, sum(current_rows)::BIGINT AS keys
FROM bronze_version_counts
GROUP BY table_name
UNION ALL
SELECT 'bronze_slack_messages', count(*), count(DISTINCT (org_id, channel_id, ts))
FROM history_rows
HAVING count(*) > 0
