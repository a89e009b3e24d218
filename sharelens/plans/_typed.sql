typed_raw AS (
  SELECT
    CASE WHEN regexp_full_match(substr(trim(sale_date, {{ws}}), 1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(substr(trim(sale_date, {{ws}}), 1, 10) AS DATE) END AS sale_date,
    trim(product_id, {{ws}}) AS product_id,
    trim(store_id, {{ws}}) AS store_id,
    trim(company, {{ws}}) AS company,
    CAST(coalesce(CASE WHEN regexp_full_match(trim(quantity, {{ws}}), {{number}})
         THEN TRY_CAST(trim(quantity, {{ws}}) AS DECIMAL(23,9)) END, 0) AS DECIMAL(23,9)) AS quantity,
    CAST(coalesce(CASE WHEN regexp_full_match(trim(unit_price, {{ws}}), {{number}})
         THEN TRY_CAST(trim(unit_price, {{ws}}) AS DECIMAL(23,9)) END, 0) AS DECIMAL(23,9)) AS unit_price,
    CAST(coalesce(CASE WHEN regexp_full_match(trim(revenue, {{ws}}), {{number}})
         THEN TRY_CAST(trim(revenue, {{ws}}) AS DECIMAL(23,9)) END, 0) AS DECIMAL(23,9)) AS revenue,
    CASE WHEN lower(trim(company, {{ws}})) = 'own' THEN 'focal'
         WHEN lower(trim(company, {{ws}})) = 'chain' THEN 'chain'
         ELSE 'other' END AS segment,
    file_name, line_no, received_at
  FROM sale_records
),
typed_lines AS (
  SELECT sale_date, product_id, store_id, company, quantity, unit_price, revenue,
         CAST(coalesce(TRY_CAST(quantity * unit_price AS DECIMAL(23,9)), 0) AS DECIMAL(23,9)) AS line_amount,
         segment, file_name, line_no, received_at
  FROM typed_raw
)
