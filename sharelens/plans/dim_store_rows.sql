WITH {{star}}
SELECT store_key, store_id, region, store_cluster, territory_key FROM dim_store
