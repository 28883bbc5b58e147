-- The last listing of each channel.
SELECT org_id AS organisation_id, id AS channel_id, name AS channel_name, listing_id
FROM chat_channels
WHERE org_id <> '' AND id <> ''
QUALIFY listing_id = max(listing_id) OVER (PARTITION BY org_id, id)
