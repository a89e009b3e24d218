WITH {{star}}
SELECT r.sale_date, r.product_id, r.store_id, r.company, r.quantity, r.unit_price, r.revenue,
       r.file_name, r.line_no, r.received_at,
       CASE WHEN r.product_id IS NULL THEN 'null_product'
            WHEN r.store_id IS NULL THEN 'null_store'
            ELSE 'unknown_store' END AS reason
FROM sale_records r
LEFT JOIN dim_store s ON trim(r.store_id, {{ws}}) = s.store_id
WHERE r.product_id IS NULL OR r.store_id IS NULL OR s.store_id IS NULL
