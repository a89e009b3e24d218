WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at DESC) AS rn
  FROM sale_records
)
SELECT file_name, line_no, sale_date, product_id, store_id, company, quantity, unit_price, revenue, received_at
FROM ranked WHERE rn = 1
