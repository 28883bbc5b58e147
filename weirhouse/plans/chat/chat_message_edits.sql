WITH sightings AS (
    SELECT
        *,
        row_number() OVER message AS place,
        first_value(text) OVER message AS first_text
    FROM (
        SELECT * FROM live_deliveries
        UNION ALL BY NAME
        SELECT * FROM history_rows
        QUALIFY row_number() OVER (
            PARTITION BY org_id, channel_id, ts, fetched_at ORDER BY row_id
        ) = 1
    )
    WINDOW message AS (
        PARTITION BY org_id, channel_id, ts ORDER BY inserted_at, delivery_id NULLS FIRST
    )
)
SELECT
    organisation_id, channel_id, message_id,
    count(*) AS sightings,
    count(DISTINCT text) AS texts,
    first_text,
    arg_max(text, place) AS last_text,
    min(inserted_at) FILTER (text <> first_text) AS first_changed_at
FROM sightings
GROUP BY ALL
HAVING texts > 1
