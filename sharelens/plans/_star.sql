{{typed}},
store_rows AS (
  SELECT trim(store_id, {{ws}}) AS store_id,
         min(CASE WHEN trim(territory, {{ws}}) <> '' THEN trim(territory, {{ws}}) END) AS territory,
         min(CASE WHEN trim(region, {{ws}}) <> '' THEN trim(region, {{ws}}) END) AS region,
         min(CASE WHEN trim(store_cluster, {{ws}}) <> '' THEN trim(store_cluster, {{ws}}) END) AS store_cluster
  FROM branches
  WHERE store_id IS NOT NULL AND territory IS NOT NULL
  GROUP BY trim(store_id, {{ws}})
),
-- Territory keys are not stated here: a territory's name stands in their place.
dim_store AS (
  SELECT row_number() OVER (ORDER BY territory, store_id) AS store_key, store_id, region, store_cluster, territory,
         territory AS territory_key
  FROM store_rows WHERE territory IS NOT NULL
),
product_rows AS (
  SELECT trim(product_id, {{ws}}) AS product_id, trim(category, {{ws}}) AS category,
         trim(product_name, {{ws}}) AS product_name
  FROM products WHERE product_id IS NOT NULL
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id, category NULLS FIRST, product_name NULLS FIRST) AS product_key,
         product_id, category, product_name
  FROM product_rows
),
fact AS (
  SELECT l.*, s.store_key, s.territory_key, s.territory, s.region, s.store_cluster,
         p.product_key, p.category, p.product_name
  FROM typed_lines l
  JOIN dim_store s ON l.store_id = s.store_id
  LEFT JOIN dim_product p ON l.product_id = p.product_id
  WHERE l.product_id IS NOT NULL
)
