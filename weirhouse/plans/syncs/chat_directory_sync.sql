SELECT 'user' AS kind, organisation_id, user_id AS id, name, user_name AS real_name, listing_id
FROM current_users
UNION ALL
SELECT 'channel', organisation_id, channel_id, channel_name, NULL, listing_id
FROM current_channels
