-- For every request, its stream's state on arrival and when the stream next started running.
SELECT
    delivery_id,
    (
        SELECT status FROM stream_states AS s
        WHERE s.org_id = w.org_id AND changed_at <= received_at
        ORDER BY changed_at DESC, change_id DESC
        LIMIT 1
    ) AS stream_status,
    (
        SELECT min(changed_at) AT TIME ZONE 'UTC' FROM stream_states AS s
        WHERE s.org_id = w.org_id AND changed_at > received_at AND status = 'RUNNING'
    ) AS resumes_at
FROM chat_webhooks AS w
