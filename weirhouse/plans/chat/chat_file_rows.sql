SELECT
    organisation_id, channel_id, file.id AS file_id, message_id,
    coalesce(file.name, '') AS file_name,
    coalesce(file.filetype, '') AS file_type,
    coalesce(file.size, 0) AS size
FROM (SELECT *, unnest(files) AS file, generate_subscripts(files, 1) AS position FROM history_rows)
WHERE file.id <> ''
QUALIFY row_number() OVER (
    PARTITION BY org_id, channel_id, file.id ORDER BY fetched_at DESC, row_id DESC, position DESC
) = 1
