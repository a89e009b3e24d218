WITH counts AS (
  SELECT 'branches' AS table_name, 'store_id' AS column_name, store_id AS value, count(*) AS count FROM branches GROUP BY store_id
  UNION ALL
  SELECT 'branches' AS table_name, 'territory' AS column_name, territory AS value, count(*) AS count FROM branches GROUP BY territory
  UNION ALL
  SELECT 'branches' AS table_name, 'region' AS column_name, region AS value, count(*) AS count FROM branches GROUP BY region
  UNION ALL
  SELECT 'branches' AS table_name, 'store_cluster' AS column_name, store_cluster AS value, count(*) AS count FROM branches GROUP BY store_cluster
  UNION ALL
  SELECT 'products' AS table_name, 'product_id' AS column_name, product_id AS value, count(*) AS count FROM products GROUP BY product_id
  UNION ALL
  SELECT 'products' AS table_name, 'category' AS column_name, category AS value, count(*) AS count FROM products GROUP BY category
  UNION ALL
  SELECT 'products' AS table_name, 'product_name' AS column_name, product_name AS value, count(*) AS count FROM products GROUP BY product_name
  UNION ALL
  SELECT 'sale_records' AS table_name, 'sale_date' AS column_name, sale_date AS value, count(*) AS count FROM sale_records GROUP BY sale_date
  UNION ALL
  SELECT 'sale_records' AS table_name, 'product_id' AS column_name, product_id AS value, count(*) AS count FROM sale_records GROUP BY product_id
  UNION ALL
  SELECT 'sale_records' AS table_name, 'store_id' AS column_name, store_id AS value, count(*) AS count FROM sale_records GROUP BY store_id
  UNION ALL
  SELECT 'sale_records' AS table_name, 'company' AS column_name, company AS value, count(*) AS count FROM sale_records GROUP BY company
  UNION ALL
  SELECT 'sale_records' AS table_name, 'quantity' AS column_name, quantity AS value, count(*) AS count FROM sale_records GROUP BY quantity
  UNION ALL
  SELECT 'sale_records' AS table_name, 'unit_price' AS column_name, unit_price AS value, count(*) AS count FROM sale_records GROUP BY unit_price
  UNION ALL
  SELECT 'sale_records' AS table_name, 'revenue' AS column_name, revenue AS value, count(*) AS count FROM sale_records GROUP BY revenue
  UNION ALL
  SELECT 'sale_records' AS table_name, 'file_name' AS column_name, file_name AS value, count(*) AS count FROM sale_records GROUP BY file_name
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_name, column_name
                                    ORDER BY count DESC, value NULLS FIRST) AS INTEGER) AS rank
  FROM counts
)
SELECT table_name, column_name, rank, value, count FROM ranked WHERE rank <= 5
