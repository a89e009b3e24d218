fact_sales AS (
  SELECT row_number() OVER (ORDER BY sale_date NULLS FIRST, store_id, product_id, company NULLS FIRST,
                                     quantity, unit_price, revenue, product_key NULLS FIRST) AS sale_key,
         store_key, territory_key, territory, product_key, sale_date, product_id, store_id, company,
         quantity, unit_price, revenue, line_amount, segment, product_name
  FROM fact
)
