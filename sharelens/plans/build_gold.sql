WITH {{star}}, {{layer_counts}}
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM gold_counts
