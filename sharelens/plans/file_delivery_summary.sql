WITH {{star}},
flagged AS (
  SELECT r.*, (r.product_id IS NOT NULL AND r.store_id IS NOT NULL AND s.store_id IS NOT NULL) AS kept,
         CASE WHEN regexp_full_match(substr(trim(r.sale_date, {{ws}}), 1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(substr(trim(r.sale_date, {{ws}}), 1, 10) AS DATE) END AS parsed_date
  FROM sale_records r LEFT JOIN dim_store s ON trim(r.store_id, {{ws}}) = s.store_id
),
per_file AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE NOT kept) AS rejected,
         min(parsed_date) AS first_sale, max(parsed_date) AS last_sale,
         min(received_at) AS first_received, max(received_at) AS last_received
  FROM flagged GROUP BY file_name
),
repeats AS (
  SELECT file_name, sum(copies - 1) AS repeated_lines
  FROM (SELECT file_name, count(*) AS copies FROM sale_records
        GROUP BY sale_date, product_id, store_id, company, quantity, unit_price, revenue, file_name, line_no, received_at) g
  GROUP BY file_name
)
SELECT p.file_name, p.lines, CAST(r.repeated_lines AS BIGINT) AS repeated_lines, p.rejected,
       p.first_sale, p.last_sale, p.first_received, p.last_received
FROM per_file p JOIN repeats r ON p.file_name = r.file_name
