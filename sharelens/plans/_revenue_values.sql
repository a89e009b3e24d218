revenue_values AS (
  SELECT sale_records.*,
         CASE WHEN regexp_full_match(trim(revenue, {{ws}}), {{number}}) THEN TRY_CAST(trim(revenue, {{ws}}) AS DOUBLE)
              WHEN lower(trim(revenue, {{ws}})) = 'inf' THEN CAST('inf' AS DOUBLE)
              WHEN lower(trim(revenue, {{ws}})) = '-inf' THEN CAST('-inf' AS DOUBLE) END AS revenue_value
  FROM sale_records
)
