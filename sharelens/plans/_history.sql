initial AS (
  SELECT product_id, category, product_name
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY category NULLS FIRST, product_name NULLS FIRST) AS rn
    FROM (SELECT trim(product_id, {{ws}}) AS product_id, trim(category, {{ws}}) AS category,
                 trim(product_name, {{ws}}) AS product_name FROM products) p
    WHERE product_id IS NOT NULL AND product_id <> ''
  ) g
  WHERE rn = 1
),
events AS (
  SELECT product_id, category, product_name, 'upsert' AS kind,
         CAST(NULL AS TIMESTAMPTZ) AS changed_at, CAST(NULL AS BIGINT) AS update_id
  FROM initial
  UNION ALL
  SELECT trim(product_id, {{ws}}), category, product_name, lower(trim(change_kind, {{ws}})), changed_at, update_id
  FROM product_updates
  WHERE lower(trim(change_kind, {{ws}})) IN ('upsert', 'delete')
),
ordered AS (
  SELECT *,
         lag(kind) OVER w AS prev_kind,
         lag(category) OVER w AS prev_category,
         lag(product_name) OVER w AS prev_name
  FROM events
  WINDOW w AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST, update_id NULLS FIRST)
),
boundaries AS (
  SELECT *,
         kind = 'upsert' AND (prev_kind IS NULL OR prev_kind = 'delete'
              OR prev_category IS DISTINCT FROM category OR prev_name IS DISTINCT FROM product_name) AS opens
  FROM ordered
),
versions AS (
  SELECT product_id, category, product_name, changed_at AS valid_from, update_id, opens,
         lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST, update_id NULLS FIRST) AS valid_to
  FROM boundaries WHERE opens OR kind = 'delete'
),
history AS (
  SELECT product_id,
         CAST(row_number() OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST, update_id NULLS FIRST) AS INTEGER) AS version,
         category, product_name, valid_from, valid_to, valid_to IS NULL AS is_current
  FROM versions
  WHERE opens AND (valid_from IS NULL OR valid_to IS NULL OR valid_from <> valid_to)
)
