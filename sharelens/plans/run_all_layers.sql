WITH {{star}}, {{layer_counts}}
SELECT layer, table_name, CAST(row_count AS BIGINT) AS row_count FROM staging_counts
UNION ALL SELECT layer, table_name, CAST(row_count AS BIGINT) FROM silver_counts
UNION ALL SELECT layer, table_name, CAST(row_count AS BIGINT) FROM gold_counts
