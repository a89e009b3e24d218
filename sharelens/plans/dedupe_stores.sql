WITH t AS (
  SELECT trim(store_id, {{ws}}) AS store_id, trim(territory, {{ws}}) AS territory,
         trim(region, {{ws}}) AS region, trim(store_cluster, {{ws}}) AS store_cluster
  FROM branches
)
SELECT store_id,
       min(CASE WHEN territory <> '' THEN territory END) AS territory,
       min(CASE WHEN region <> '' THEN region END) AS region,
       min(CASE WHEN store_cluster <> '' THEN store_cluster END) AS store_cluster,
       count(*) AS n_rows,
       count(DISTINCT CASE WHEN territory <> '' THEN territory END) AS n_territories
FROM t
WHERE store_id IS NOT NULL AND store_id <> ''
GROUP BY store_id
