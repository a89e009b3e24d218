WITH {{star}}
SELECT sale_date, {{split}}, count(*) AS lines
FROM fact WHERE sale_date IS NOT NULL
GROUP BY sale_date
