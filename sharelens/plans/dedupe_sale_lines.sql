WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY sale_date, product_id, store_id, company, quantity, unit_price, revenue
                            ORDER BY received_at, file_name, line_no) AS rn,
         count(*) OVER (PARTITION BY sale_date, product_id, store_id, company, quantity, unit_price, revenue) AS copies
  FROM sale_records
)
SELECT sale_date, product_id, store_id, company, quantity, unit_price, revenue, file_name, line_no, received_at, copies
FROM ranked WHERE rn = 1
