SELECT 'sale_records' AS table_name, 'quantity' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN quantity IN ('', 'NA', '#N/A', 'null', 'NaN', 'N/A', 'None') THEN NULL ELSE CASE WHEN regexp_full_match(trim(quantity, {{ws}}), {{number}}) THEN TRY_CAST(trim(quantity, {{ws}}) AS DOUBLE) WHEN lower(trim(quantity, {{ws}})) = 'inf' THEN CAST('inf' AS DOUBLE) WHEN lower(trim(quantity, {{ws}})) = '-inf' THEN CAST('-inf' AS DOUBLE) END END AS x FROM sale_records) v
HAVING (SELECT count(*) FROM sale_records WHERE quantity IS NOT NULL AND quantity NOT IN ('', 'NA', '#N/A', 'null', 'NaN', 'N/A', 'None')
       AND NOT (regexp_full_match(trim(quantity, {{ws}}), {{number}}) OR lower(trim(quantity, {{ws}})) IN ('inf', '-inf'))) = 0
UNION ALL
SELECT 'sale_records' AS table_name, 'unit_price' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN unit_price IN ('', 'NA', '#N/A', 'null', 'NaN', 'N/A', 'None') THEN NULL ELSE CASE WHEN regexp_full_match(trim(unit_price, {{ws}}), {{number}}) THEN TRY_CAST(trim(unit_price, {{ws}}) AS DOUBLE) WHEN lower(trim(unit_price, {{ws}})) = 'inf' THEN CAST('inf' AS DOUBLE) WHEN lower(trim(unit_price, {{ws}})) = '-inf' THEN CAST('-inf' AS DOUBLE) END END AS x FROM sale_records) v
HAVING (SELECT count(*) FROM sale_records WHERE unit_price IS NOT NULL AND unit_price NOT IN ('', 'NA', '#N/A', 'null', 'NaN', 'N/A', 'None')
       AND NOT (regexp_full_match(trim(unit_price, {{ws}}), {{number}}) OR lower(trim(unit_price, {{ws}})) IN ('inf', '-inf'))) = 0
UNION ALL
SELECT 'sale_records' AS table_name, 'revenue' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN revenue IN ('', 'NA', '#N/A', 'null', 'NaN', 'N/A', 'None') THEN NULL ELSE CASE WHEN regexp_full_match(trim(revenue, {{ws}}), {{number}}) THEN TRY_CAST(trim(revenue, {{ws}}) AS DOUBLE) WHEN lower(trim(revenue, {{ws}})) = 'inf' THEN CAST('inf' AS DOUBLE) WHEN lower(trim(revenue, {{ws}})) = '-inf' THEN CAST('-inf' AS DOUBLE) END END AS x FROM sale_records) v
HAVING (SELECT count(*) FROM sale_records WHERE revenue IS NOT NULL AND revenue NOT IN ('', 'NA', '#N/A', 'null', 'NaN', 'N/A', 'None')
       AND NOT (regexp_full_match(trim(revenue, {{ws}}), {{number}}) OR lower(trim(revenue, {{ws}})) IN ('inf', '-inf'))) = 0
UNION ALL
SELECT 'sale_records' AS table_name, 'file_name' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN file_name IN ('', 'NA', '#N/A', 'null', 'NaN', 'N/A', 'None') THEN NULL ELSE CASE WHEN regexp_full_match(trim(file_name, {{ws}}), {{number}}) THEN TRY_CAST(trim(file_name, {{ws}}) AS DOUBLE) WHEN lower(trim(file_name, {{ws}})) = 'inf' THEN CAST('inf' AS DOUBLE) WHEN lower(trim(file_name, {{ws}})) = '-inf' THEN CAST('-inf' AS DOUBLE) END END AS x FROM sale_records) v
HAVING (SELECT count(*) FROM sale_records WHERE file_name IS NOT NULL AND file_name NOT IN ('', 'NA', '#N/A', 'null', 'NaN', 'N/A', 'None')
       AND NOT (regexp_full_match(trim(file_name, {{ws}}), {{number}}) OR lower(trim(file_name, {{ws}})) IN ('inf', '-inf'))) = 0
UNION ALL
SELECT 'sale_records' AS table_name, 'line_no' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CAST(line_no AS DOUBLE) AS x FROM sale_records) v

