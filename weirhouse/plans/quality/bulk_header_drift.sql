WITH fields AS (
    SELECT * FROM object_fields WHERE service = 'salesforce' AND field_name <> 'organisation_id'
),
mentions AS (
    SELECT object_name, page_id, unnest(cells) AS source_name
    FROM csv_lines
    SEMI JOIN fields USING (object_name)
    WHERE position = 0
    UNION ALL
    SELECT object_name, NULL, array_to_string(list_transform(
        string_split(replace(field_name, '_months', ''), '_'),
        lambda word: upper(word[1]) || word[2:]
    ), '')
    FROM fields
),
names AS (
    SELECT
        object_name, source_name,
        regexp_replace(
            lower(source_name[1] || regexp_replace(source_name[2:], '([A-Z])', '_\1', 'g')),
            '^contract_term$', 'contract_term_months'
        ) AS field_name,
        count(DISTINCT page_id) AS pages_with
    FROM mentions
    WHERE source_name <> ''
    GROUP BY ALL
)
SELECT
    object_name, source_name, field_name,
    field_type IS NOT NULL AS declared,
    pages_with,
    (SELECT count(*) FROM bulk_pages AS p WHERE p.object_name = n.object_name AND body <> '')
        - pages_with AS pages_without
FROM names AS n
LEFT JOIN fields USING (object_name, field_name)
