WITH {{star}}
SELECT product_id, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM fact WHERE product_key IS NULL
GROUP BY product_id
