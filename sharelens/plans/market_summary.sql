WITH {{star}}, {{product_share}}
SELECT count(*) AS sale_count,
       CAST(sum(f.revenue) AS DECIMAL(38,9)) AS market_revenue,
       avg(s.focal_share_pct) AS mean_share_pct,
       quantile_disc(s.focal_share_pct, 0.5) AS median_share_pct,
       max(s.focal_share_pct) AS max_share_pct,
       min(s.focal_share_pct) AS min_share_pct,
       CAST(coalesce(sum(f.revenue) FILTER (f.segment = 'focal'), 0) AS DECIMAL(38,9)) AS focal_revenue,
       CAST(coalesce(sum(f.revenue) FILTER (f.segment <> 'focal'), 0) AS DECIMAL(38,9)) AS competitor_revenue
FROM fact f JOIN product_share s USING (product_id)
HAVING count(*) > 0
