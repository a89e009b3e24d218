WITH {{history}}
SELECT h.product_id, h.category, h.product_name, h.valid_from, CAST(c.versions AS INTEGER) AS versions
FROM history h
JOIN (SELECT product_id, count(*) AS versions FROM history GROUP BY product_id) c ON h.product_id = c.product_id
WHERE h.is_current
