SELECT 'branches' AS table_name, 'store_id' AS column_name, count(*) AS rows, CAST(4 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(store_id AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(store_id AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(store_id AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'territory' AS column_name, count(*) AS rows, CAST(4 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(territory AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(territory AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(territory AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'region' AS column_name, count(*) AS rows, CAST(4 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(region AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(region AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(region AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'store_cluster' AS column_name, count(*) AS rows, CAST(4 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(store_cluster AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(store_cluster AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(store_cluster AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM branches
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS rows, CAST(3 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(product_id AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(product_id AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(product_id AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, count(*) AS rows, CAST(3 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(category AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(category AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(category AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) AS rows, CAST(3 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(product_name AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(product_name AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(product_name AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM products
UNION ALL
SELECT 'sale_records' AS table_name, 'sale_date' AS column_name, count(*) AS rows, CAST(10 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(sale_date AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(sale_date AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(sale_date AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'product_id' AS column_name, count(*) AS rows, CAST(10 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(product_id AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(product_id AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(product_id AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'store_id' AS column_name, count(*) AS rows, CAST(10 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(store_id AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(store_id AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(store_id AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'company' AS column_name, count(*) AS rows, CAST(10 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(company AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(company AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(company AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'quantity' AS column_name, count(*) AS rows, CAST(10 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(quantity AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(quantity AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(quantity AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'unit_price' AS column_name, count(*) AS rows, CAST(10 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(unit_price AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(unit_price AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(unit_price AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'revenue' AS column_name, count(*) AS rows, CAST(10 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(revenue AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(revenue AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(revenue AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'file_name' AS column_name, count(*) AS rows, CAST(10 AS INTEGER) AS columns,
       'string' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(file_name AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(file_name AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(file_name AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'line_no' AS column_name, count(*) AS rows, CAST(10 AS INTEGER) AS columns,
       'bigint' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(line_no AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(line_no AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(line_no AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM sale_records
UNION ALL
SELECT 'sale_records' AS table_name, 'received_at' AS column_name, count(*) AS rows, CAST(10 AS INTEGER) AS columns,
       'timestamp' AS type,
       count(*) FILTER (WHERE regexp_full_match(CAST(received_at AS VARCHAR), '[+-]?[0-9]+')) AS integer_like,
       count(*) FILTER (WHERE (regexp_full_match(trim(CAST(received_at AS VARCHAR), {{ws}}), {{number}}) OR lower(trim(CAST(received_at AS VARCHAR), {{ws}})) IN ('inf', '-inf'))) AS number_like
FROM sale_records
