WITH {{typed}},
dated AS (
  SELECT *, date_diff('day', sale_date, CAST(received_at AS DATE)) AS delay
  FROM typed_lines WHERE sale_date IS NOT NULL
)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
       count(*) AS lines,
       count(*) FILTER (WHERE delay <= 3) AS lines_within_3,
       count(*) FILTER (WHERE delay <= 30) AS lines_within_30,
       count(*) FILTER (WHERE delay > 30) AS lines_after_30,
       CAST(coalesce(sum(CASE WHEN delay > 30 THEN revenue END), 0) AS DECIMAL(38,9)) AS revenue_after_30,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM dated GROUP BY 1
