-- Every webhook request with its verdict under the sample data's made-up key, and its envelope.
WITH key_blocks AS (
    SELECT pad, unhex(string_agg(printf('%02x', xor(byte, pad)), '' ORDER BY place)) AS block
    FROM (
        SELECT range AS place, ascii(substr('fixture-signing-key', range, 1)) AS byte
        FROM range(1, 65)
    ), (VALUES (54), (92)) AS pads (pad)
    GROUP BY pad
)
SELECT
    * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at),
    CASE
        WHEN coalesce(request_timestamp, '') = '' OR coalesce(signature, '') = ''
            THEN 'missing_header'
        WHEN NOT regexp_full_match(request_timestamp, '[0-9]+') THEN 'bad_timestamp'
        WHEN coalesce(abs(
            try_cast(request_timestamp AS BIGINT)::HUGEINT * 1000000 - epoch_us(w.received_at)
        ) > 300000000, true) THEN 'stale'
        WHEN signature = 'v0=' || sha256(
            (SELECT block FROM key_blocks WHERE pad = 92) || unhex(sha256(
                (SELECT block FROM key_blocks WHERE pad = 54)
                    || encode('v0:' || request_timestamp || ':' || body)
            ))
        ) THEN 'genuine'
        ELSE 'bad_signature'
    END AS verdict,
    coalesce(json_type(document) = 'OBJECT', false) AS readable,
    document ->> '$.type' AS envelope_type,
    coalesce((document ->> '$.event.type') = 'message', false)
        AND coalesce(document ->> '$.event.subtype', '') = ''
        AND coalesce(document ->> '$.event.bot_id', '') = '' AS is_plain,
    nullif(document ->> '$.event.channel', '') AS channel_id,
    nullif(document ->> '$.event.ts', '') AS ts
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM chat_webhooks) AS w
