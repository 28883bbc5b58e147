SELECT
    d.organisation_id, d.id AS deal_id, d.amount AS deal_amount,
    count(l.id) AS line_items,
    sum(l.amount) AS line_total,
    count(l.id) FILTER (l.quantity IS NULL OR l.unit_price IS NULL OR l.amount IS NULL)
        AS incomplete_lines,
    count(*) FILTER (abs(l.amount - l.quantity * l.unit_price) > 0.005) AS inconsistent_lines,
    abs(d.amount - line_total) <= 0.005 AS amounts_agree
FROM current_records AS d
LEFT JOIN current_records AS l
    ON l.object_name = 'LineItems' AND l.org_id = d.org_id AND l.deal_id = d.id
WHERE d.object_name = 'Deals'
GROUP BY d.organisation_id, d.id, d.amount
