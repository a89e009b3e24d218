WITH {{star}}, {{product_share}}
SELECT product_id, product_name, focal_revenue, other_revenue, chain_revenue, focal_share_pct
FROM product_share
ORDER BY focal_share_pct DESC, product_id
LIMIT 1
