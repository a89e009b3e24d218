WITH {{star}},
totals AS (SELECT {{split}} FROM fact)
SELECT 'focal' AS segment, focal_revenue AS revenue,
       100.0 * (CAST(focal_revenue AS DOUBLE) / NULLIF(CAST(market_revenue AS DOUBLE), 0)) AS share_pct FROM totals
UNION ALL
SELECT 'other', other_revenue,
       100.0 * (CAST(other_revenue AS DOUBLE) / NULLIF(CAST(market_revenue AS DOUBLE), 0)) FROM totals
UNION ALL
SELECT 'chain', chain_revenue,
       100.0 * (CAST(chain_revenue AS DOUBLE) / NULLIF(CAST(market_revenue AS DOUBLE), 0)) FROM totals
