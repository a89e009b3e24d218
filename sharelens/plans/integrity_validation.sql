WITH {{star}},
catalogue AS (SELECT product_id, count(*) AS rows FROM dim_product GROUP BY product_id),
flagged AS (
  SELECT r.*, s.store_id AS known_store, c.rows AS catalogue_rows,
         (r.product_id IS NOT NULL AND r.store_id IS NOT NULL AND s.store_id IS NOT NULL) AS kept
  FROM sale_records r
  LEFT JOIN dim_store s ON trim(r.store_id, {{ws}}) = s.store_id
  LEFT JOIN catalogue c ON trim(r.product_id, {{ws}}) = c.product_id
),
bad AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE product_id IS NULL) AS null_product,
         count(*) FILTER (WHERE store_id IS NULL) AS null_store,
         count(*) FILTER (WHERE store_id IS NOT NULL AND known_store IS NULL) AS unknown_store,
         count(*) FILTER (WHERE kept AND catalogue_rows IS NULL) AS unknown_product,
         count(*) FILTER (WHERE sale_date IS NOT NULL AND NOT coalesce(
             regexp_full_match(substr(trim(sale_date, {{ws}}), 1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND TRY_CAST(substr(trim(sale_date, {{ws}}), 1, 10) AS DATE) IS NOT NULL, FALSE)) AS bad_date,
         count(*) FILTER (WHERE quantity IS NOT NULL AND NOT coalesce(regexp_full_match(trim(quantity, {{ws}}), {{number}})
             AND TRY_CAST(trim(quantity, {{ws}}) AS DECIMAL(23,9)) IS NOT NULL, FALSE)) AS bad_quantity,
         count(*) FILTER (WHERE unit_price IS NOT NULL AND NOT coalesce(regexp_full_match(trim(unit_price, {{ws}}), {{number}})
             AND TRY_CAST(trim(unit_price, {{ws}}) AS DECIMAL(23,9)) IS NOT NULL, FALSE)) AS bad_unit_price,
         count(*) FILTER (WHERE revenue IS NOT NULL AND NOT coalesce(regexp_full_match(trim(revenue, {{ws}}), {{number}})
             AND TRY_CAST(trim(revenue, {{ws}}) AS DECIMAL(23,9)) IS NOT NULL, FALSE)) AS bad_revenue,
         coalesce(sum(CASE WHEN kept THEN catalogue_rows - 1 END), 0) AS fanout_extra
  FROM flagged
),
repeats AS (
  SELECT coalesce(sum(copies - 1), 0) AS exact_repeat
  FROM (SELECT count(*) AS copies FROM sale_records
        GROUP BY sale_date, product_id, store_id, company, quantity, unit_price, revenue, file_name, line_no, received_at) g
),
checks AS (
  SELECT 'null_product' AS "check", null_product AS lines, n FROM bad
  UNION ALL SELECT 'null_store', null_store, n FROM bad
  UNION ALL SELECT 'unknown_store', unknown_store, n FROM bad
  UNION ALL SELECT 'unknown_product', unknown_product, n FROM bad
  UNION ALL SELECT 'bad_date', bad_date, n FROM bad
  UNION ALL SELECT 'bad_quantity', bad_quantity, n FROM bad
  UNION ALL SELECT 'bad_unit_price', bad_unit_price, n FROM bad
  UNION ALL SELECT 'bad_revenue', bad_revenue, n FROM bad
  UNION ALL SELECT 'exact_repeat', exact_repeat, n FROM bad, repeats
  UNION ALL SELECT 'fanout_extra', fanout_extra, n FROM bad
)
SELECT "check", CAST(lines AS BIGINT) AS lines,
       100.0 * CAST(lines AS DOUBLE) / NULLIF(CAST(n AS DOUBLE), 0) AS pct
FROM checks
