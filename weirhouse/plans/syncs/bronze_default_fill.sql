SELECT
    object_name, organisation_id, id,
    if(is_line, coalesce(deal_id, ''), NULL) AS deal_id,
    if(is_line, coalesce(product_id, ''), NULL) AS product_id,
    if(is_line, coalesce(name, ''), NULL) AS name,
    if(is_line, coalesce(quantity, 0), NULL) AS quantity,
    if(is_line, coalesce(unit_price, 0), NULL) AS unit_price,
    if(is_line, coalesce(amount, 0), NULL) AS amount,
    if(is_line, NULL, coalesce(label, '')) AS label,
    if(is_line, NULL, coalesce(display_order, 0)) AS display_order,
    if(is_line, NULL, coalesce(active, false)) AS active,
    coalesce(updated_at, TIMESTAMP '1970-01-01') AS updated_at,
    (if(is_line, 7, 4) - list_count([
        r.deal_id, r.product_id, r.name, r.quantity::VARCHAR, r.unit_price::VARCHAR,
        r.amount::VARCHAR, r.label, r.display_order::VARCHAR, r.active::VARCHAR,
        r.updated_at::VARCHAR
    ]))::INT AS filled
FROM (SELECT *, object_name = 'LineItems' AS is_line FROM current_records) AS r
WHERE object_name IN ('LineItems', 'Pipelines')
