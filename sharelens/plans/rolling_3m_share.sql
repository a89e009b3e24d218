WITH {{star}},
monthly AS (
  SELECT territory_key, CAST(date_trunc('month', sale_date) AS DATE) AS month,
         sum(CASE WHEN segment = 'focal' THEN revenue ELSE 0 END) AS focal_revenue,
         sum(revenue) AS market_revenue
  FROM fact WHERE sale_date IS NOT NULL
  GROUP BY 1, 2
),
rolled AS (
  SELECT m.territory_key, m.month,
         CAST(sum(w.focal_revenue) AS DECIMAL(38,9)) AS focal_revenue_3m,
         CAST(sum(w.market_revenue) AS DECIMAL(38,9)) AS market_revenue_3m
  FROM monthly m
  JOIN monthly w ON w.territory_key = m.territory_key
   AND w.month BETWEEN CAST(m.month - INTERVAL 2 MONTH AS DATE) AND m.month
  GROUP BY m.territory_key, m.month
)
SELECT territory_key, month, focal_revenue_3m, market_revenue_3m,
       100.0 * (CAST(focal_revenue_3m AS DOUBLE) / NULLIF(CAST(market_revenue_3m AS DOUBLE), 0)) AS focal_share_3m_pct
FROM rolled
