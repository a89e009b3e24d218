WITH {{star}},
sums AS (
  SELECT f.store_key, s.store_id, s.territory_key,
         CAST(sum(revenue) AS DECIMAL(38,9)) AS market_revenue,
         CAST(sum(CASE WHEN segment = 'focal' THEN revenue ELSE 0 END) AS DECIMAL(38,9)) AS focal_revenue
  FROM fact f JOIN dim_store s ON f.store_key = s.store_key
  GROUP BY f.store_key, s.store_id, s.territory_key
)
SELECT store_key, store_id, territory_key, market_revenue, focal_revenue,
       100.0 * (CAST(focal_revenue AS DOUBLE) / NULLIF(CAST(market_revenue AS DOUBLE), 0)) AS focal_share_pct,
       100.0 * (CAST(market_revenue AS DOUBLE)
                / NULLIF(CAST(sum(market_revenue) OVER (PARTITION BY territory_key) AS DOUBLE), 0)) AS territory_pct,
       CAST(row_number() OVER (PARTITION BY territory_key ORDER BY market_revenue DESC, store_id) AS INTEGER)
         AS rank_in_territory
FROM sums
