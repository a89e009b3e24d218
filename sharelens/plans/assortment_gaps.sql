WITH {{star}},
sold AS (SELECT * FROM fact WHERE product_id <> ''),
focal AS (SELECT DISTINCT territory_key, product_id FROM sold WHERE segment = 'focal')
SELECT s.territory_key, s.territory, s.product_id, count(*) AS competitor_lines,
       CAST(sum(revenue) AS DECIMAL(38,9)) AS competitor_revenue,
       (SELECT count(*) FROM focal f WHERE f.product_id = s.product_id) AS focal_territories
FROM sold s
WHERE NOT EXISTS (SELECT 1 FROM focal f WHERE f.territory_key = s.territory_key AND f.product_id = s.product_id)
GROUP BY 1, 2, 3
