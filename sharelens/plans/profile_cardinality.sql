SELECT 'branches' AS table_name, 'store_id' AS column_name, count(DISTINCT store_id) AS distinct_count,
       count(*) - count(store_id) AS nulls FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'territory' AS column_name, count(DISTINCT territory) AS distinct_count,
       count(*) - count(territory) AS nulls FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'region' AS column_name, count(DISTINCT region) AS distinct_count,
       count(*) - count(region) AS nulls FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'store_cluster' AS column_name, count(DISTINCT store_cluster) AS distinct_count,
       count(*) - count(store_cluster) AS nulls FROM branches
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(DISTINCT product_id) AS distinct_count,
       count(*) - count(product_id) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, count(DISTINCT category) AS distinct_count,
       count(*) - count(category) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(DISTINCT product_name) AS distinct_count,
       count(*) - count(product_name) AS nulls FROM products
UNION ALL
SELECT 'sale_records' AS table_name, 'sale_date' AS column_name, count(DISTINCT sale_date) AS distinct_count,
       count(*) - count(sale_date) AS nulls FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'product_id' AS column_name, count(DISTINCT product_id) AS distinct_count,
       count(*) - count(product_id) AS nulls FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'store_id' AS column_name, count(DISTINCT store_id) AS distinct_count,
       count(*) - count(store_id) AS nulls FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'company' AS column_name, count(DISTINCT company) AS distinct_count,
       count(*) - count(company) AS nulls FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'quantity' AS column_name, count(DISTINCT quantity) AS distinct_count,
       count(*) - count(quantity) AS nulls FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'unit_price' AS column_name, count(DISTINCT unit_price) AS distinct_count,
       count(*) - count(unit_price) AS nulls FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'revenue' AS column_name, count(DISTINCT revenue) AS distinct_count,
       count(*) - count(revenue) AS nulls FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'file_name' AS column_name, count(DISTINCT file_name) AS distinct_count,
       count(*) - count(file_name) AS nulls FROM sale_records
