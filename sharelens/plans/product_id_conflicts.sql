WITH t AS (
  SELECT trim(product_id, {{ws}}) AS product_id, trim(category, {{ws}}) AS category,
         trim(product_name, {{ws}}) AS product_name
  FROM products WHERE product_id IS NOT NULL
)
SELECT product_id, count(*) AS rows,
       count(DISTINCT struct_pack(c := category, n := product_name)) AS distinct_versions,
       coalesce(list_sort(list_distinct(list(category))), []) AS categories
FROM t GROUP BY product_id HAVING count(*) > 1
