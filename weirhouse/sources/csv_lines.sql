-- The cells of every non-blank line of the bulk pages. Position 0 is the header.
SELECT
    page_id,
    object_name,
    line_no - 1 AS position,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
FROM (
    SELECT page_id, object_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, list_filter(
            regexp_extract_all(body, '((?:"[^"]*"|[^"\n])*?)(?:\r?\n|$)', 1), lambda it: it <> ''
        ) AS lines
        FROM bulk_pages
    )
)
