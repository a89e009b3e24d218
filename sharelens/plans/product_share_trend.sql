WITH {{star}},
monthly AS (
  SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
         CAST(sum(CASE WHEN segment = 'focal' THEN revenue ELSE 0 END) AS DECIMAL(38,9)) AS focal_revenue,
         CAST(sum(revenue) AS DECIMAL(38,9)) AS market_revenue,
         coalesce({{share}}, 0.0) AS focal_share_pct
  FROM fact WHERE sale_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.product_id, m.month, m.focal_revenue, m.market_revenue, m.focal_share_pct,
       p.focal_share_pct AS prev_share_pct,
       m.focal_share_pct - p.focal_share_pct AS share_change_pp
FROM monthly m
LEFT JOIN monthly p ON p.product_id = m.product_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
