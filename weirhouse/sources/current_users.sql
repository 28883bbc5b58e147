-- The last listing of each user.
SELECT
    org_id AS organisation_id, id AS user_id, name, coalesce(real_name, '') AS user_name, listing_id
FROM chat_users
WHERE org_id <> '' AND id <> ''
QUALIFY listing_id = max(listing_id) OVER (PARTITION BY org_id, id)
