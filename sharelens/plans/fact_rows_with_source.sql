WITH {{star}}
SELECT store_key, territory_key, product_key, sale_date, product_id, store_id, company,
       quantity, unit_price, revenue, line_amount, file_name, line_no, received_at
FROM fact
