WITH {{typed}}
SELECT product_id, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue, count(*) AS line_count
FROM typed_lines WHERE product_id IS NOT NULL
GROUP BY product_id
