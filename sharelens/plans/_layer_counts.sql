staging_counts AS (
  SELECT 'staging' AS layer, 'stg_stores' AS table_name, (SELECT count(*) FROM branches) AS row_count,
         CAST(0 AS BIGINT) AS lost
  UNION ALL SELECT 'staging', 'stg_products', (SELECT count(*) FROM products), 0
  UNION ALL SELECT 'staging', 'stg_sales', (SELECT count(*) FROM sale_records),
         (SELECT count(*) FROM sale_records WHERE revenue IS NOT NULL
            AND NOT (regexp_full_match(trim(revenue, {{ws}}), {{number}}) OR lower(trim(revenue, {{ws}})) IN ('inf', '-inf')))
),
silver_counts AS (
  SELECT 'silver' AS layer, 'dim_territory' AS table_name, (SELECT count(DISTINCT nullif(trim(territory, {{ws}}), '')) FROM branches) AS row_count
  UNION ALL SELECT 'silver', 'dim_store', (SELECT count(*) FROM dim_store)
  UNION ALL SELECT 'silver', 'dim_product', (SELECT count(*) FROM dim_product)
  UNION ALL SELECT 'silver', 'fact_sales', (SELECT count(*) FROM fact)
),
gold_counts AS (
  SELECT 'gold' AS layer, 'sales_share_detail' AS table_name, (SELECT count(*) FROM fact) AS row_count
  UNION ALL SELECT 'gold', 'market_split', 3
  UNION ALL SELECT 'gold', 'leading_product', least(1, (SELECT count(DISTINCT product_id) FROM fact))
  UNION ALL SELECT 'gold', 'top_products_by_share', least(5, (SELECT count(DISTINCT product_id) FROM fact))
  UNION ALL SELECT 'gold', 'market_summary', least(1, (SELECT count(*) FROM fact))
  UNION ALL SELECT 'gold', 'monthly_share',
         (SELECT count(DISTINCT date_trunc('month', sale_date)) FROM fact WHERE sale_date IS NOT NULL)
)
