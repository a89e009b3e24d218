WITH {{star}},
dated AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, segment, revenue, ends_with(file_name, '.resend') AS withdrawn
  FROM fact WHERE sale_date IS NOT NULL
),
before AS (SELECT month, {{share}} AS share FROM dated GROUP BY 1),
after AS (SELECT month, {{share}} AS share FROM dated WHERE NOT withdrawn GROUP BY 1),
gone AS (
  SELECT month, count(*) AS rows_withdrawn, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue_withdrawn
  FROM dated WHERE withdrawn GROUP BY 1
)
SELECT month, rows_withdrawn, revenue_withdrawn, before.share AS share_before_pct, after.share AS share_after_pct
FROM gone JOIN before USING (month) LEFT JOIN after USING (month)
