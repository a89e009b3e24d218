WITH {{star}}
SELECT category, count(*) AS lines, {{split}}, {{share}} AS focal_share_pct
FROM fact GROUP BY category
