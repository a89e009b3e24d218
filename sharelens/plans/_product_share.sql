product_share AS (
  SELECT product_id, min(product_name) AS product_name, {{split}}, count(*) AS lines,
         coalesce(100.0 * (CAST(sum(CASE WHEN segment = 'focal' THEN revenue ELSE 0 END) AS DOUBLE)
                  / NULLIF(CAST(sum(revenue) AS DOUBLE), 0)), 0.0) AS focal_share_pct
  FROM fact GROUP BY product_id
)
