WITH {{star}},
product_revenue AS (
  SELECT product_id, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue FROM typed_lines
  WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT p.product_key, p.product_id, p.category, p.product_name,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(38,9)) AS product_revenue,
       CAST(NULL AS TIMESTAMPTZ) AS valid_to, TRUE AS is_current
FROM dim_product p LEFT JOIN product_revenue r ON p.product_id = r.product_id
