SELECT 'branches' AS table_name, (SELECT count(*) FROM branches) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM branches) d) AS distinct_rows,
       (SELECT count(*) FROM branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM branches) d) AS duplicate_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products) d) AS distinct_rows,
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products) d) AS duplicate_rows
UNION ALL
SELECT 'sale_records' AS table_name, (SELECT count(*) FROM sale_records) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_records) d) AS distinct_rows,
       (SELECT count(*) FROM sale_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_records) d) AS duplicate_rows
