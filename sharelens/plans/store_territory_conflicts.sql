WITH t AS (
  SELECT nullif(trim(store_id, {{ws}}), '') AS store_id, nullif(trim(territory, {{ws}}), '') AS territory,
         nullif(trim(region, {{ws}}), '') AS region, nullif(trim(store_cluster, {{ws}}), '') AS store_cluster
  FROM branches
),
g AS (
  SELECT store_id, count(*) AS rows,
         coalesce(list_sort(list_distinct(list(territory))), []) AS territories,
         coalesce(list_sort(list_distinct(list(region))), []) AS regions,
         coalesce(list_sort(list_distinct(list(store_cluster))), []) AS clusters
  FROM t WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT store_id, rows, territories, regions, clusters FROM g
WHERE len(territories) > 1 OR len(regions) > 1 OR len(clusters) > 1
