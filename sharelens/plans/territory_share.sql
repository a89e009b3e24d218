WITH {{star}}
SELECT f.territory_key, f.territory, {{split}},
       {{share}} AS focal_share_pct,
       count(DISTINCT store_key) AS stores,
       count(*) AS lines
FROM fact f
GROUP BY f.territory_key, f.territory
