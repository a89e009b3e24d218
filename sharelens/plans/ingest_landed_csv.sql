WITH {{landed}}
SELECT file_name, line_no,
       values[list_position(names, 'sale_date')] AS sale_date,
       values[list_position(names, 'product_id')] AS product_id,
       values[list_position(names, 'store_id')] AS store_id,
       values[list_position(names, 'company')] AS company,
       values[list_position(names, 'quantity')] AS quantity,
       values[list_position(names, 'unit_price')] AS unit_price,
       values[list_position(names, 'revenue')] AS revenue
FROM unquoted
