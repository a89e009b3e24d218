WITH {{star}}
SELECT region, store_cluster, {{split}}, {{share}} AS focal_share_pct
FROM fact GROUP BY region, store_cluster
