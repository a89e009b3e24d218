WITH {{star}},
monthly AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, {{split}}
  FROM fact WHERE sale_date IS NOT NULL GROUP BY 1
),
series AS (
  SELECT month, focal_revenue, chain_revenue,
         100.0 * (CAST(focal_revenue AS DOUBLE) / NULLIF(CAST(market_revenue AS DOUBLE), 0)) AS focal_share_pct,
         100.0 * (CAST(chain_revenue AS DOUBLE) / NULLIF(CAST(market_revenue AS DOUBLE), 0)) AS chain_share_pct
  FROM monthly
)
SELECT s.month, s.focal_revenue, s.chain_revenue, s.focal_share_pct, s.chain_share_pct,
       p.focal_share_pct AS prev_focal_share_pct,
       s.focal_share_pct - p.focal_share_pct AS share_change_pp,
       100.0 * CAST(s.focal_revenue - p.focal_revenue AS DOUBLE) / NULLIF(CAST(p.focal_revenue AS DOUBLE), 0)
         AS focal_revenue_growth_pct
FROM series s
LEFT JOIN series p ON p.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)
