WITH {{star}},
sums AS (
  SELECT f.territory_key, f.territory,
         CAST(sum(CASE WHEN segment = 'focal' THEN revenue ELSE 0 END) AS DECIMAL(38,9)) AS focal_revenue,
         CAST(sum(CASE WHEN segment <> 'focal' THEN revenue ELSE 0 END) AS DECIMAL(38,9)) AS competitor_revenue,
         CAST(sum(revenue) AS DECIMAL(38,9)) AS market_revenue
  FROM fact f
  GROUP BY f.territory_key, f.territory
)
SELECT CAST(row_number() OVER (ORDER BY competitor_revenue DESC, territory, territory_key) AS INTEGER) AS rank,
       territory_key, territory, focal_revenue, competitor_revenue, market_revenue,
       100.0 * (CAST(focal_revenue AS DOUBLE) / NULLIF(CAST(market_revenue AS DOUBLE), 0)) AS focal_share_pct
FROM sums
