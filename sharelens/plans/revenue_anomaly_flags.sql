WITH v AS (
  SELECT file_name, line_no, trim(product_id, {{ws}}) AS product_id, trim(store_id, {{ws}}) AS store_id,
         CASE WHEN regexp_full_match(trim(quantity, {{ws}}), {{number}}) THEN TRY_CAST(trim(quantity, {{ws}}) AS DECIMAL(23,9)) END AS q,
         CASE WHEN regexp_full_match(trim(unit_price, {{ws}}), {{number}}) THEN TRY_CAST(trim(unit_price, {{ws}}) AS DECIMAL(23,9)) END AS p,
         CASE WHEN regexp_full_match(trim(revenue, {{ws}}), {{number}}) THEN TRY_CAST(trim(revenue, {{ws}}) AS DECIMAL(23,9)) END AS r
  FROM sale_records
),
w AS (
  SELECT *, CAST(coalesce(TRY_CAST(q * p AS DECIMAL(23,9)), 0) AS DECIMAL(23,9)) AS la
  FROM v WHERE q IS NOT NULL AND p IS NOT NULL AND r IS NOT NULL
)
SELECT file_name, line_no, product_id, store_id, q AS quantity, p AS unit_price, r AS revenue, la AS line_amount,
       CAST(r - la AS DECIMAL(23,9)) AS difference
FROM w
WHERE abs(r - la) > 0.01 AND abs(r - la) > 0.01 * abs(la)
