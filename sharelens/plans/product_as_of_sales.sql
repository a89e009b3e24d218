WITH {{star}}, {{history}},
kept AS (
  SELECT l.* FROM typed_lines l JOIN dim_store s ON l.store_id = s.store_id
  WHERE l.product_id IS NOT NULL AND l.sale_date IS NOT NULL
),
matched AS (
  SELECT k.sale_date, k.revenue, h.category
  FROM kept k
  LEFT JOIN history h ON h.product_id = k.product_id
   AND (h.valid_from IS NULL OR h.valid_from <= CAST(k.sale_date AS TIMESTAMPTZ))
   AND (h.valid_to IS NULL OR h.valid_to > CAST(k.sale_date AS TIMESTAMPTZ))
)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, category AS category_as_of,
       count(*) AS lines, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue
FROM matched GROUP BY 1, 2
