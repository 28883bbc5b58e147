-- One row per record and declared field: its source text, and that text read as each type.
WITH texts AS (
    SELECT
        f.service, f.object_name, line.page_id, line.position, f.field_name, f.field_type,
        line.cells[len(fields) + 1 - list_position(list_reverse(fields), f.field_name)] AS text
    FROM csv_lines AS line
    JOIN (
        SELECT
            page_id,
            list_transform(cells, lambda name: regexp_replace(
                lower(name[1] || regexp_replace(name[2:], '([A-Z])', '_\1', 'g')),
                '^contract_term$', 'contract_term_months'
            )) AS fields
        FROM csv_lines
        WHERE position = 0
    ) AS header USING (page_id)
    JOIN object_fields AS f ON f.service = 'salesforce' AND f.object_name = line.object_name
    WHERE line.position > 0
    UNION ALL
    SELECT
        service, object_name, page_id, r.position, field_name, field_type,
        CASE field_name
            WHEN 'id' THEN result ->> '$.id'
            WHEN 'updated_at' THEN coalesce(
                nullif(result ->> '$.properties.hs_lastmodifieddate', ''), result ->> '$.updatedAt'
            )
            ELSE result ->> ('$.properties.' || field_name)
        END
    FROM (
        SELECT
            service, object_name, page_id,
            unnest(results) AS result, generate_subscripts(results, 1) AS position
        FROM page_fetches
        WHERE readable
    ) AS r
    JOIN object_fields USING (service, object_name)
),
split AS (
    SELECT
        *,
        trim(text, ' ' || chr(9) || chr(10) || chr(13)) AS bare,
        regexp_extract(
            bare,
            '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{1,9}))?'
                || '(?:Z|([+-])(\d\d):?(\d\d))?)?$',
            ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']
        ) AS part
    FROM texts
)
SELECT
    * EXCLUDE (bare, part),
    nullif(text, '') AS as_string,
    CASE
        WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE)
    END AS as_float,
    try_cast(trunc(as_float) AS INT) AS as_int,
    CASE WHEN text <> '' THEN lower(bare) IN ('true', '1', 'yes') END AS as_bool,
    make_timestamp(1000 * CASE
        WHEN regexp_full_match(bare, '\d{1,13}') THEN bare::BIGINT
        WHEN part.day >= '0001' THEN epoch_ms(try_cast(part.day AS DATE))
            + ('0' || part.h)::BIGINT * 3600000 + ('0' || part.m)::BIGINT * 60000
            + ('0' || part.s || rpad(part.fraction, 3, '0'))::BIGINT
            - (part.sign || '1')::BIGINT
                * (('0' || part.zone_h)::BIGINT * 60 + ('0' || part.zone_m)::BIGINT) * 60000
    END) AS as_datetime
FROM split
