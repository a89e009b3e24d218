WITH {{star}},
monthly AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, {{split}}
  FROM fact WHERE sale_date IS NOT NULL
  GROUP BY 1
)
SELECT month, focal_revenue, chain_revenue,
       100.0 * (CAST(focal_revenue AS DOUBLE) / NULLIF(CAST(market_revenue AS DOUBLE), 0)) AS focal_share_pct,
       100.0 * (CAST(chain_revenue AS DOUBLE) / NULLIF(CAST(market_revenue AS DOUBLE), 0)) AS chain_share_pct
FROM monthly
