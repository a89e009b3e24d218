WITH {{revenue_values}}
SELECT company, coalesce(sum(CASE WHEN isfinite(revenue_value) THEN revenue_value END), 0.0) AS revenue, count(*) AS lines
FROM revenue_values GROUP BY company
