SELECT
    organisation_id, channel_id, message_id, user_id, text, message_ts, thread_ts, source,
    processing_date, inserted_at,
    coalesce(make_timestamp((sent * 1000000)::BIGINT), received_at)::DATE AS message_date
FROM live_deliveries
QUALIFY row_number() OVER (
    PARTITION BY org_id, channel_id, ts ORDER BY received_at DESC, delivery_id DESC
) = 1
