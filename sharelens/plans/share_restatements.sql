WITH {{star}},
dated AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(date_trunc('month', received_at) AS DATE) AS as_of,
         revenue, CASE WHEN segment = 'focal' THEN revenue ELSE 0 END AS focal
  FROM fact WHERE sale_date IS NOT NULL
),
moments AS (SELECT month, as_of, count(*) AS new_lines FROM dated GROUP BY ALL),
known AS (
  SELECT m.month, m.as_of, m.new_lines,
         (SELECT CAST(sum(focal) AS DECIMAL(38,9)) FROM dated d WHERE d.month = m.month AND d.as_of <= m.as_of) AS focal_revenue,
         (SELECT CAST(sum(revenue) AS DECIMAL(38,9)) FROM dated d WHERE d.month = m.month AND d.as_of <= m.as_of) AS market_revenue
  FROM moments m
),
shares AS (
  SELECT *, 100.0 * (CAST(focal_revenue AS DOUBLE) / NULLIF(CAST(market_revenue AS DOUBLE), 0)) AS focal_share_pct FROM known
)
SELECT *, focal_share_pct - lag(focal_share_pct) OVER (PARTITION BY month ORDER BY as_of) AS restated_pp
FROM shares
