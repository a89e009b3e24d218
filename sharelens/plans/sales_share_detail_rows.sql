WITH {{star}}, {{fact_sales}}, {{product_share}}
SELECT f.sale_key, f.territory_key, f.product_key, f.territory, f.product_id, f.product_name,
       CAST(CASE WHEN f.segment = 'other' THEN f.revenue ELSE 0 END AS DECIMAL(23,9)) AS other_revenue,
       CAST(CASE WHEN f.segment = 'chain' THEN f.revenue ELSE 0 END AS DECIMAL(23,9)) AS chain_revenue,
       CAST(CASE WHEN f.segment = 'focal' THEN f.revenue ELSE 0 END AS DECIMAL(23,9)) AS focal_revenue,
       f.revenue AS market_revenue,
       s.focal_share_pct
FROM fact_sales f
JOIN product_share s ON f.product_id = s.product_id
