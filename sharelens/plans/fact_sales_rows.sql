WITH {{star}}, {{fact_sales}}
SELECT sale_key, store_key, territory_key, product_key, sale_date, product_id, store_id, company,
       quantity, unit_price, revenue, line_amount
FROM fact_sales
