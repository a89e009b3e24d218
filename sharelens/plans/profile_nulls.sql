WITH counts AS (
  SELECT 'branches' AS table_name, 'store_id' AS column_name, 1 AS position, count(*) - count(store_id) AS null_count, count(*) AS rows FROM branches
  UNION ALL
  SELECT 'branches' AS table_name, 'territory' AS column_name, 2 AS position, count(*) - count(territory) AS null_count, count(*) AS rows FROM branches
  UNION ALL
  SELECT 'branches' AS table_name, 'region' AS column_name, 3 AS position, count(*) - count(region) AS null_count, count(*) AS rows FROM branches
  UNION ALL
  SELECT 'branches' AS table_name, 'store_cluster' AS column_name, 4 AS position, count(*) - count(store_cluster) AS null_count, count(*) AS rows FROM branches
  UNION ALL
  SELECT 'products' AS table_name, 'product_id' AS column_name, 1 AS position, count(*) - count(product_id) AS null_count, count(*) AS rows FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'category' AS column_name, 2 AS position, count(*) - count(category) AS null_count, count(*) AS rows FROM products
  UNION ALL
  SELECT 'products' AS table_name, 'product_name' AS column_name, 3 AS position, count(*) - count(product_name) AS null_count, count(*) AS rows FROM products
  UNION ALL
  SELECT 'sale_records' AS table_name, 'sale_date' AS column_name, 1 AS position, count(*) - count(sale_date) AS null_count, count(*) AS rows FROM sale_records
  UNION ALL
  SELECT 'sale_records' AS table_name, 'product_id' AS column_name, 2 AS position, count(*) - count(product_id) AS null_count, count(*) AS rows FROM sale_records
  UNION ALL
  SELECT 'sale_records' AS table_name, 'store_id' AS column_name, 3 AS position, count(*) - count(store_id) AS null_count, count(*) AS rows FROM sale_records
  UNION ALL
  SELECT 'sale_records' AS table_name, 'company' AS column_name, 4 AS position, count(*) - count(company) AS null_count, count(*) AS rows FROM sale_records
  UNION ALL
  SELECT 'sale_records' AS table_name, 'quantity' AS column_name, 5 AS position, count(*) - count(quantity) AS null_count, count(*) AS rows FROM sale_records
  UNION ALL
  SELECT 'sale_records' AS table_name, 'unit_price' AS column_name, 6 AS position, count(*) - count(unit_price) AS null_count, count(*) AS rows FROM sale_records
  UNION ALL
  SELECT 'sale_records' AS table_name, 'revenue' AS column_name, 7 AS position, count(*) - count(revenue) AS null_count, count(*) AS rows FROM sale_records
  UNION ALL
  SELECT 'sale_records' AS table_name, 'file_name' AS column_name, 8 AS position, count(*) - count(file_name) AS null_count, count(*) AS rows FROM sale_records
  UNION ALL
  SELECT 'sale_records' AS table_name, 'line_no' AS column_name, 9 AS position, count(*) - count(line_no) AS null_count, count(*) AS rows FROM sale_records
  UNION ALL
  SELECT 'sale_records' AS table_name, 'received_at' AS column_name, 10 AS position, count(*) - count(received_at) AS null_count, count(*) AS rows FROM sale_records
)
SELECT table_name, column_name, null_count,
       round_even(100.0 * CAST(null_count AS DOUBLE) / NULLIF(CAST(rows AS DOUBLE), 0), 2) AS null_pct,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, position) AS INTEGER) AS rank
FROM counts
