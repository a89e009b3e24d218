WITH {{star}}
SELECT CAST(date_trunc('month', f.sale_date) AS DATE) AS month, f.territory_key, f.territory, f.category,
       count(*) AS lines,
       CAST(sum(quantity) AS DECIMAL(38,9)) AS quantity,
       CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue,
       CAST(sum(CASE WHEN segment = 'focal' THEN revenue ELSE 0 END) AS DECIMAL(38,9)) AS focal_revenue,
       CAST(sum(CASE WHEN segment = 'chain' THEN revenue ELSE 0 END) AS DECIMAL(38,9)) AS chain_revenue,
       CAST(sum(CASE WHEN segment = 'other' THEN revenue ELSE 0 END) AS DECIMAL(38,9)) AS other_revenue
FROM fact f
WHERE f.sale_date IS NOT NULL
GROUP BY 1, 2, 3, 4
