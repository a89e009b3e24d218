WITH {{revenue_values}},
totals AS (
  SELECT product_id, coalesce(sum(CASE WHEN isfinite(revenue_value) THEN revenue_value END), 0.0) AS revenue
  FROM revenue_values GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id NULLS FIRST) AS INTEGER) AS rank, product_id, revenue
FROM totals
ORDER BY revenue DESC, product_id NULLS FIRST
LIMIT 5
