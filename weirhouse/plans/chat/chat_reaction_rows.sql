SELECT DISTINCT *
FROM (
    SELECT
        organisation_id, channel_id, message_id,
        reaction.name AS emoji, unnest(reaction.users) AS user_id
    FROM (SELECT *, unnest(reactions) AS reaction FROM history_rows)
)
WHERE emoji <> '' AND user_id <> ''
