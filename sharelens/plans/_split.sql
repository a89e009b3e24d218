CAST(sum(CASE WHEN segment = 'focal' THEN revenue ELSE 0 END) AS DECIMAL(38,9)) AS focal_revenue,
  CAST(sum(CASE WHEN segment = 'chain' THEN revenue ELSE 0 END) AS DECIMAL(38,9)) AS chain_revenue,
  CAST(sum(CASE WHEN segment = 'other' THEN revenue ELSE 0 END) AS DECIMAL(38,9)) AS other_revenue,
  CAST(sum(revenue) AS DECIMAL(38,9)) AS market_revenue
