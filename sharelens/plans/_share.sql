100.0 * (CAST(sum(CASE WHEN segment = 'focal' THEN revenue ELSE 0 END) AS DOUBLE) / NULLIF(CAST(sum(revenue) AS DOUBLE), 0))
