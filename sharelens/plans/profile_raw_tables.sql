SELECT 'branches' AS table_name, '*' AS column_name, 'row_count' AS metric, CAST(count(*) AS DOUBLE) AS value FROM branches
UNION ALL
SELECT 'branches', '*', 'column_count', 4.0
UNION ALL
SELECT 'branches', '*', 'duplicate_rows', CAST((SELECT count(*) FROM branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM branches) d) AS DOUBLE)
UNION ALL
SELECT 'branches', 'store_id', 'null_count', CAST(count(*) - count(store_id) AS DOUBLE) FROM branches
UNION ALL
SELECT 'branches', 'store_id', 'null_pct', round_even(100.0 * CAST(count(*) - count(store_id) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM branches
UNION ALL
SELECT 'branches', 'store_id', 'distinct_count', CAST(count(DISTINCT store_id) AS DOUBLE) FROM branches
UNION ALL
SELECT 'branches', 'territory', 'null_count', CAST(count(*) - count(territory) AS DOUBLE) FROM branches
UNION ALL
SELECT 'branches', 'territory', 'null_pct', round_even(100.0 * CAST(count(*) - count(territory) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM branches
UNION ALL
SELECT 'branches', 'territory', 'distinct_count', CAST(count(DISTINCT territory) AS DOUBLE) FROM branches
UNION ALL
SELECT 'branches', 'region', 'null_count', CAST(count(*) - count(region) AS DOUBLE) FROM branches
UNION ALL
SELECT 'branches', 'region', 'null_pct', round_even(100.0 * CAST(count(*) - count(region) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM branches
UNION ALL
SELECT 'branches', 'region', 'distinct_count', CAST(count(DISTINCT region) AS DOUBLE) FROM branches
UNION ALL
SELECT 'branches', 'store_cluster', 'null_count', CAST(count(*) - count(store_cluster) AS DOUBLE) FROM branches
UNION ALL
SELECT 'branches', 'store_cluster', 'null_pct', round_even(100.0 * CAST(count(*) - count(store_cluster) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM branches
UNION ALL
SELECT 'branches', 'store_cluster', 'distinct_count', CAST(count(DISTINCT store_cluster) AS DOUBLE) FROM branches
UNION ALL
SELECT 'products' AS table_name, '*' AS column_name, 'row_count' AS metric, CAST(count(*) AS DOUBLE) AS value FROM products
UNION ALL
SELECT 'products', '*', 'column_count', 3.0
UNION ALL
SELECT 'products', '*', 'duplicate_rows', CAST((SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products) d) AS DOUBLE)
UNION ALL
SELECT 'products', 'product_id', 'null_count', CAST(count(*) - count(product_id) AS DOUBLE) FROM products
UNION ALL
SELECT 'products', 'product_id', 'null_pct', round_even(100.0 * CAST(count(*) - count(product_id) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM products
UNION ALL
SELECT 'products', 'product_id', 'distinct_count', CAST(count(DISTINCT product_id) AS DOUBLE) FROM products
UNION ALL
SELECT 'products', 'category', 'null_count', CAST(count(*) - count(category) AS DOUBLE) FROM products
UNION ALL
SELECT 'products', 'category', 'null_pct', round_even(100.0 * CAST(count(*) - count(category) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM products
UNION ALL
SELECT 'products', 'category', 'distinct_count', CAST(count(DISTINCT category) AS DOUBLE) FROM products
UNION ALL
SELECT 'products', 'product_name', 'null_count', CAST(count(*) - count(product_name) AS DOUBLE) FROM products
UNION ALL
SELECT 'products', 'product_name', 'null_pct', round_even(100.0 * CAST(count(*) - count(product_name) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM products
UNION ALL
SELECT 'products', 'product_name', 'distinct_count', CAST(count(DISTINCT product_name) AS DOUBLE) FROM products
UNION ALL
SELECT 'sale_records' AS table_name, '*' AS column_name, 'row_count' AS metric, CAST(count(*) AS DOUBLE) AS value FROM sale_records
UNION ALL
SELECT 'sale_records', '*', 'column_count', 10.0
UNION ALL
SELECT 'sale_records', '*', 'duplicate_rows', CAST((SELECT count(*) FROM sale_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_records) d) AS DOUBLE)
UNION ALL
SELECT 'sale_records', 'sale_date', 'null_count', CAST(count(*) - count(sale_date) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'sale_date', 'null_pct', round_even(100.0 * CAST(count(*) - count(sale_date) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM sale_records
UNION ALL
SELECT 'sale_records', 'sale_date', 'distinct_count', CAST(count(DISTINCT sale_date) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'product_id', 'null_count', CAST(count(*) - count(product_id) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'product_id', 'null_pct', round_even(100.0 * CAST(count(*) - count(product_id) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM sale_records
UNION ALL
SELECT 'sale_records', 'product_id', 'distinct_count', CAST(count(DISTINCT product_id) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'store_id', 'null_count', CAST(count(*) - count(store_id) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'store_id', 'null_pct', round_even(100.0 * CAST(count(*) - count(store_id) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM sale_records
UNION ALL
SELECT 'sale_records', 'store_id', 'distinct_count', CAST(count(DISTINCT store_id) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'company', 'null_count', CAST(count(*) - count(company) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'company', 'null_pct', round_even(100.0 * CAST(count(*) - count(company) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM sale_records
UNION ALL
SELECT 'sale_records', 'company', 'distinct_count', CAST(count(DISTINCT company) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'quantity', 'null_count', CAST(count(*) - count(quantity) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'quantity', 'null_pct', round_even(100.0 * CAST(count(*) - count(quantity) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM sale_records
UNION ALL
SELECT 'sale_records', 'quantity', 'distinct_count', CAST(count(DISTINCT quantity) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'unit_price', 'null_count', CAST(count(*) - count(unit_price) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'unit_price', 'null_pct', round_even(100.0 * CAST(count(*) - count(unit_price) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM sale_records
UNION ALL
SELECT 'sale_records', 'unit_price', 'distinct_count', CAST(count(DISTINCT unit_price) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'revenue', 'null_count', CAST(count(*) - count(revenue) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'revenue', 'null_pct', round_even(100.0 * CAST(count(*) - count(revenue) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM sale_records
UNION ALL
SELECT 'sale_records', 'revenue', 'distinct_count', CAST(count(DISTINCT revenue) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'file_name', 'null_count', CAST(count(*) - count(file_name) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'file_name', 'null_pct', round_even(100.0 * CAST(count(*) - count(file_name) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM sale_records
UNION ALL
SELECT 'sale_records', 'file_name', 'distinct_count', CAST(count(DISTINCT file_name) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'line_no', 'null_count', CAST(count(*) - count(line_no) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'line_no', 'null_pct', round_even(100.0 * CAST(count(*) - count(line_no) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM sale_records
UNION ALL
SELECT 'sale_records', 'line_no', 'distinct_count', CAST(count(DISTINCT line_no) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'received_at', 'null_count', CAST(count(*) - count(received_at) AS DOUBLE) FROM sale_records
UNION ALL
SELECT 'sale_records', 'received_at', 'null_pct', round_even(100.0 * CAST(count(*) - count(received_at) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0), 2) FROM sale_records
UNION ALL
SELECT 'sale_records', 'received_at', 'distinct_count', CAST(count(DISTINCT received_at) AS DOUBLE) FROM sale_records
