WITH {{star}}
SELECT store_key, store_id, territory_key, region, store_cluster
FROM dim_store s
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.store_key = s.store_key)
